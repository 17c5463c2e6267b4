"""Dimension lookups of the ledger: activities, sessions, weights and bands.

The activity catalog is a fixed dimension and the session registry grows
with the number of groups.  Neither join carries a broadcast hint: Spark
broadcasts a side only when its size statistics fall under
``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by
adaptive execution) and falls back to a shuffle join otherwise.  Skewed join
keys (one very large group) are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academetrics import rules
from academetrics.functions.scales import grade_band, round_half_even_sql


def activity_lookup(catalog: DataFrame) -> DataFrame:
    """Catalog reduced to its natural key and the three attached values."""
    return catalog.selectExpr(
        "materia AS MATERIA",
        "modalidad AS MODALIDAD",
        "actividad AS ACTIVIDAD",
        "uid_actividad AS UID_ACTIVIDAD",
        "CAST(peso AS DOUBLE) AS PESO",
        "CAST(num_sesion AS STRING) AS NUM_SESION",
    )


def join_activities(long: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach activity id, weight and session number by subject, modality, activity.

    Rows that match nothing keep nulls; a null key part matches nothing.
    """
    joined = long.join(activity_lookup(catalog), ["MATERIA", "MODALIDAD", "ACTIVIDAD"], "left")
    return joined.select(*long.columns, "UID_ACTIVIDAD", "PESO", "NUM_SESION")


def session_number_text(sesion) -> F.Column:
    """Session number as base-ten integer text (``3`` or ``3.0`` gives ``'3'``)."""
    as_int = sesion.cast("double").cast("long")
    return F.when(
        sesion.isNull(), F.raise_error(F.lit("session number is null in the session registry"))
    ).otherwise(as_int.cast("string"))


def normalize_session_key(sessions: DataFrame) -> DataFrame:
    """Session registry reduced to (UID_GRUPO, SESION as integer text, UID_SESION)."""
    return sessions.select(
        F.col("uid_grupo").alias("UID_GRUPO"),
        session_number_text(F.col("sesion")).alias("SESION"),
        F.col("uid_sesion").alias("UID_SESION"),
    )


def join_sessions(enriched: DataFrame, sessions: DataFrame) -> DataFrame:
    """Resolve UID_SESION by group code and session number compared as text.

    ``'06'`` does not match ``6``; two registry rows for one group and number
    give two rows; no match leaves UID_SESION null.
    """
    keys = normalize_session_key(sessions).withColumnRenamed("SESION", "NUM_SESION")
    joined = enriched.join(keys, ["UID_GRUPO", "NUM_SESION"], "left")
    return joined.select(*enriched.columns, "UID_SESION")


def weighted_impact(df: DataFrame) -> DataFrame:
    """IMPACTO_REAL = grade x weight in double precision, rounded half-even to 4 places."""
    product = "`NOTA_CUANTITATIVA` * `PESO`"
    return df.withColumn("IMPACTO_REAL", F.expr(round_half_even_sql(product, 4)))


def with_grade_band(df: DataFrame, grade_column: str = "NOTA_CUANTITATIVA") -> DataFrame:
    """Add TRAMO, the band of the grade (null for null grades and grades above 5)."""
    return df.withColumn("TRAMO", grade_band(grade_column))


def project_fact(enriched: DataFrame) -> DataFrame:
    """The seven fact columns in order; COD_FEEDBACK is left empty for the teacher."""
    return enriched.selectExpr(
        *[
            "CAST(NULL AS STRING) AS COD_FEEDBACK" if name == "COD_FEEDBACK" else name
            for name in rules.FACT_COLUMNS
        ]
    )


def session_fallback(fact: DataFrame) -> DataFrame:
    """Keep unresolved grades under a visible placeholder session, flagged."""
    missing = F.col("UID_SESION").isNull()
    return fact.select(
        F.coalesce(F.col("UID_SESION"), F.lit(rules.FALLBACK_SESSION)).alias("UID_SESION"),
        *[c for c in rules.FACT_COLUMNS if c != "UID_SESION"],
        missing.alias("SESION_RESPALDO"),
    )
