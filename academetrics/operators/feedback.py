"""Candidate feedback codes per subject and grade band.

The dictionary lists the codes a teacher may assign, with an impact
coefficient and its position in the source file.  For every subject the
candidates of a band are the codes whose coefficient falls in the band's
range, joined with ``|`` in file order.  The lookup has six rows per subject
and is computed once, then joined to the grades.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academetrics import rules
from academetrics.functions.scales import grade_band
from academetrics.functions.sql import ident, text_literal


def _coef_in_band_sql(band: str) -> str:
    low, high = rules.BAND_COEFFICIENTS[band]
    if low == high:
        return f"coef = {low}BD"
    return f"coef BETWEEN {low}BD AND {high}BD"


def _codes_sql(band: str) -> str:
    """Codes of one band in file order, as an array."""
    chosen = f"collect_list(CASE WHEN {_coef_in_band_sql(band)} THEN entry END)"
    return f"transform(array_sort({chosen}), e -> e.code)"


def _joined_sql(codes: str) -> str:
    sep = text_literal(rules.CODE_SEPARATOR)
    return f"coalesce(nullif(array_join({codes}, {sep}), ''), {text_literal(rules.NO_CODE)})"


def feedback_candidates(dictionary: DataFrame, order_column: str = "fila_origen") -> DataFrame:
    """Six rows per subject: MATERIA, TRAMO, COD_FEEDBACK_ESTIMADO.

    Codes keep dictionary file order (``order_column``); a dictionary without
    that column is refused.  An empty band gives the no-code
    placeholder; SOBRESALIENTE always ends with the late-delivery code.  The
    dictionary is a fixed, small table: each subject's lists hold at most
    its own dictionary rows.
    """
    if order_column not in dictionary.columns:
        raise ValueError(f"the dictionary lacks {order_column!r}, which gives the order of its codes")
    entries = dictionary.selectExpr(
        "materia AS MATERIA",
        "coef_impacto AS coef",
        f"named_struct('pos', {ident(order_column)}, 'code', cod_feedback) AS entry",
    ).filter("MATERIA IS NOT NULL")
    late = text_literal(rules.LATE_CODE)
    bands = {
        "NULO_PLAG": text_literal(rules.NULO_PLAG_CODES),
        "DEFICIENTE": _joined_sql(_codes_sql("DEFICIENTE")),
        "INSUFICIENTE": _joined_sql(_codes_sql("INSUFICIENTE")),
        "ACEPTABLE": _joined_sql(_codes_sql("ACEPTABLE")),
        "SOBRESALIENTE": _joined_sql(f"array_append({_codes_sql('SOBRESALIENTE')}, {late})"),
        "EXCELENTE": text_literal(rules.EXCELENTE_CODES),
    }
    per_subject = entries.groupBy("MATERIA").agg(
        *[F.expr(sql).alias(band) for band, sql in bands.items()]
    )
    return per_subject.unpivot(
        ["MATERIA"], list(rules.BAND_LABELS), "TRAMO", "COD_FEEDBACK_ESTIMADO"
    )


def estimate_feedback(graded: DataFrame, candidates: DataFrame) -> DataFrame:
    """Attach TRAMO and the candidate codes of (subject, band) to each grade row.

    A null band or a subject missing from the dictionary gives a null
    estimate; a known subject with an empty band gives the placeholder.
    """
    banded = graded.withColumn("TRAMO", grade_band("NOTA_CUANTITATIVA"))
    return banded.join(candidates, ["MATERIA", "TRAMO"], "left")


def filter_coefficient_equal(dictionary: DataFrame, value: Decimal) -> DataFrame:
    """Dictionary rows whose coefficient equals ``value`` exactly."""
    return dictionary.filter(F.col("coef_impacto") == F.lit(value))


def filter_coefficient_between(dictionary: DataFrame, low: Decimal, high: Decimal) -> DataFrame:
    """Dictionary rows whose coefficient lies in [low, high], both ends included."""
    return dictionary.filter(F.col("coef_impacto").between(F.lit(low), F.lit(high)))
