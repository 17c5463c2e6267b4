"""Teachers' decisions: the final feedback code of each grade, and what follows from it.

A decision names a grade by its session, student and activity.  It may arrive
twice, be reconsidered under a new id, or withdraw an earlier choice with a null
code.  The latest one counts; picking it is a ``max`` over a struct, which Spark
combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academetrics import rules, schemas
from academetrics.functions.sql import text_literal

KEY = list(schemas.NATURAL_KEYS[schemas.FACT])


def split_by_dictionary(decisions: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions that may take effect, and those whose code the dictionary lacks as exact text.

    A null code withdraws an earlier choice, so it may take effect.
    """
    codes = dictionary.select("cod_feedback").distinct()
    usable = decisions.join(codes, "cod_feedback", "left_semi").select(*decisions.columns)
    withdrawn = decisions.filter("cod_feedback IS NULL")
    unknown = decisions.filter("cod_feedback IS NOT NULL").join(codes, "cod_feedback", "left_anti")
    return usable.unionByName(withdrawn), unknown.select(*decisions.columns)


def latest_codes(decisions: DataFrame) -> DataFrame:
    """COD_FEEDBACK of each decided grade: its latest decision, ties going to the larger id.

    Grades whose latest decision withdraws the code are left out.
    """
    latest = F.max(F.struct("decidido_en", "id", "cod_feedback"))["cod_feedback"]
    keys = [F.col(name.lower()).alias(name) for name in KEY]
    return decisions.groupBy(*keys).agg(latest.alias("COD_FEEDBACK")).filter("COD_FEEDBACK IS NOT NULL")


def with_codes(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """``fact`` with COD_FEEDBACK taken from ``codes``, which has each key at most once."""
    joined = fact.drop("COD_FEEDBACK").join(codes, KEY, "left")
    return joined.select(*fact.columns)


def feedback_letters(
    coded: DataFrame, students: DataFrame, dictionary: DataFrame, activities: DataFrame, sessions: DataFrame
) -> DataFrame:
    """One letter per enrolment with a message for each of its grades that has a code.

    ``coded`` are fact rows with their final COD_FEEDBACK.  Messages come in the
    order of the sessions.  Where the registry has several names or addresses
    for an enrolment, the smallest is used.
    """
    messages = dictionary.select(F.col("cod_feedback").alias("COD_FEEDBACK"), "mensaje")
    names = activities.select(F.col("uid_actividad").alias("UID_ACTIVIDAD"), "actividad")
    order = sessions.select(F.col("uid_sesion").alias("UID_SESION"), F.col("sesion").cast("double").alias("_number"))
    lines = (
        coded.filter("COD_FEEDBACK IS NOT NULL")
        .join(messages, "COD_FEEDBACK").join(names, "UID_ACTIVIDAD").join(order, "UID_SESION")
    )
    line = F.struct("_number", "UID_ACTIVIDAD", "UID_SESION", F.concat("actividad", F.lit(": "), "mensaje").alias("text"))
    letters = lines.groupBy("CLAVE_UNICA_ESTUDIANTE").agg(F.array_sort(F.collect_list(line)).alias("_lines"))
    people = students.groupBy(F.col("clave_unica").alias("CLAVE_UNICA_ESTUDIANTE")).agg(
        F.min("nombre").alias("NOMBRE"), F.min("email").alias("EMAIL")
    )
    return letters.join(people, "CLAVE_UNICA_ESTUDIANTE", "left").select(
        "CLAVE_UNICA_ESTUDIANTE", "NOMBRE", "EMAIL", F.col("_lines.text").alias("MENSAJES")
    )


def estimate_review(estimated: DataFrame, codes: DataFrame) -> DataFrame:
    """How often the chosen code was among the candidates, per subject and grade band.

    ``estimated`` are grade rows with TRAMO and COD_FEEDBACK_ESTIMADO.
    CODIGO_OMITIDO is the chosen code that the candidates missed most often.
    Rows are counted per code before the groups are formed, so a common subject
    costs one partial row per task and code.
    """
    none, separator = text_literal(rules.NO_CODE), text_literal(rules.CODE_SEPARATOR)
    offered = (
        f"COD_FEEDBACK <> {none} AND contains(concat({separator}, COD_FEEDBACK_ESTIMADO, {separator}), "
        f"concat({separator}, COD_FEEDBACK, {separator}))"
    )
    decided = estimated.select(*KEY, "MATERIA", "TRAMO", "COD_FEEDBACK_ESTIMADO").join(codes, KEY)
    counted = decided.groupBy("MATERIA", "TRAMO", "COD_FEEDBACK", F.expr(f"coalesce({offered}, false)").alias("_hit")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    missed = F.min(F.when(~F.col("_hit"), F.struct((-F.col("_n")).alias("n"), F.col("COD_FEEDBACK").alias("code"))))
    groups = counted.groupBy("MATERIA", "TRAMO").agg(
        F.sum("_n").alias("DECIDIDAS"),
        F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).alias("ACERTADAS"),
        missed["code"].alias("CODIGO_OMITIDO"),
    )
    share = (F.col("ACERTADAS") / F.col("DECIDIDAS")).alias("PROPORCION")
    return groups.select("MATERIA", "TRAMO", "DECIDIDAS", "ACERTADAS", share, "CODIGO_OMITIDO")
