"""Column expressions on their edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from academetrics.functions.scales import grade_band, histogram_bin, risk_class, round_half_even
from academetrics.functions.text import clean_id, group_number, normalize_name, subject_of


def _one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_clean_id(spark):
    raw = ["12.0", "12.00", "12.0.0", "007", " 1002 ", "\t1002 ", " ", "1 2", "1002.0 "]
    df = _one_column(spark, raw, "string").select("v", clean_id("v").alias("c"))
    got = {r["v"]: r["c"] for r in df.collect()}
    assert got == {
        "12.0": "12",
        "12.00": "12.00",
        "12.0.0": "12.0",
        "007": "007",
        " 1002 ": "1002",
        "\t1002 ": "1002",
        " ": "",
        "1 2": "1 2",
        "1002.0 ": "1002",
    }


def test_clean_id_of_numbers(spark):
    df = _one_column(spark, [1001.0, 1001.5], "double")
    got = [r[0] for r in df.select(clean_id("v", df.schema["v"].dataType)).collect()]
    assert got == ["1001", "1001.5"]


def test_split_group_key(spark):
    df = _one_column(spark, ["DER_CONST_1000042", "QUIM1000042", "AM_", "_7"], "string")
    got = [tuple(r) for r in df.select(subject_of("v"), group_number("v")).collect()]
    assert got == [("DER_CONST", "1000042"), ("QUIM1000042", None), ("AM", ""), ("", "7")]


def test_normalize_name_is_idempotent():
    for name in [" autoevaluación ", "AUTOEVALUACIÓN", "quiz_1", "Año Ñandú", "crème"]:
        once = normalize_name(name)
        assert normalize_name(once) == once
    assert normalize_name("AUTOEVALUACIÓN") == "AUTOEVALUACION"
    assert normalize_name(" quiz_1\t") == "QUIZ_1"
    assert normalize_name("crème") == "CRÈME"


def test_grade_bands(spark):
    values = [-1.0, 1.0, 1.01, 2.0, 3.0, 4.0, 4.5, 4.51, 5.0, 5.01, None]
    df = _one_column(spark, values, "double")
    got = [r[0] for r in df.select(grade_band("v")).collect()]
    assert got == [
        "NULO_PLAG",
        "NULO_PLAG",
        "DEFICIENTE",
        "DEFICIENTE",
        "INSUFICIENTE",
        "ACEPTABLE",
        "SOBRESALIENTE",
        "EXCELENTE",
        "EXCELENTE",
        None,
        None,
    ]


def test_risk_classes(spark):
    df = _one_column(spark, [0.0, 0.39, 0.40, 0.69, 0.70, 1.0, None], "double")
    got = [r[0] for r in df.select(risk_class("v")).collect()]
    assert got == ["Crítico", "Crítico", "Moderado", "Moderado", "Bajo", "Bajo", None]


def test_histogram_bins_follow_the_floating_point_edges(spark):
    values = [0.0, 0.05, 0.15, 0.25, 0.3, 0.35, 0.6, 0.7, 0.85, 0.95, 0.999, 1.0, -0.1, 1.1, None]
    df = _one_column(spark, values, "double")
    got = [r[0] for r in df.select(histogram_bin("v")).collect()]
    expected = []
    edges = [i * 0.05 for i in range(21)]
    for v in values:
        if v is None or v < 0 or v > 1:
            expected.append(None)
        elif v == 1.0:
            expected.append(19)
        else:
            expected.append(max(i for i in range(20) if edges[i] <= v))
    assert got == expected


@pytest.mark.parametrize("grade,weight", [(3.33, 0.125), (2.5, 0.3), (4.1, 0.15), (0.29, 0.05)])
def test_round_half_even(spark, grade, weight):
    df = spark.createDataFrame([(grade, weight)], "g double, w double")
    product = df.select((F.col("g") * F.col("w")).alias("p"))
    got = product.select(round_half_even("p", 4)).first()[0]
    scaled = grade * weight * 1e4
    assert got == round(scaled) / 1e4
    assert not math.isnan(got)
