"""CSV reading and writing keep text exactly and fail clearly on a missing path."""

import os

import pytest

from academetrics.sources.csv import read_csv, read_csv_with_rejects, write_csv
from tests.helpers import assert_same_rows

# Made-up dictionary rows with awkward text: quotes, guillemets, line breaks,
# surrounding spaces and tabs, accents, an empty text and a missing value.
ROWS = [
    ("C1", "Concepto «uno»", 0.2, 'dice "hola"\ny adiós', 1),
    ("C2", "  espacios  ", 0.45, "\ttabulado\t", 2),
    ("C3", "", 1.0, "línea 1\r\nlínea 2", 3),
    ("C4", None, 0.3, "fin, con coma", 4),
]
SCHEMA = "cod_feedback string, concepto string, coef_impacto double, mensaje string, fila_origen int"


def test_round_trip_keeps_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dictionary")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), path)
    back = read_csv(spark, path, multiline=True)
    assert back.schema.simpleString() == f"struct<{SCHEMA.replace(' ', ':').replace(',:', ',')}>"
    assert_same_rows(back.collect(), ROWS, "csv round trip")


def test_pinned_column_stays_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "catalog")
    rows = [("A1", "06", 0.125), ("A2", "10", 0.3)]
    write_csv(spark.createDataFrame(rows, "uid string, num_sesion string, peso double"), path)
    inferred = read_csv(spark, path)
    assert inferred.schema["num_sesion"].dataType.simpleString() == "int"
    pinned = read_csv(spark, path, types={"num_sesion": "string"})
    assert [r["num_sesion"] for r in pinned.orderBy("uid").collect()] == ["06", "10"]
    assert pinned.schema["peso"].dataType.simpleString() == "double"


def test_writing_again_replaces_the_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "again")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), path)
    write_csv(spark.createDataFrame(ROWS[:1], SCHEMA), path)
    assert read_csv(spark, path, multiline=True).count() == 1


def test_missing_path_names_it(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "nowhere.csv")
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        read_csv(spark, missing)


def test_unreadable_pinned_value_fails(spark, scratch_dir):
    """The text is made up for the test."""
    spark.createDataFrame([("a", "1.5"), ("b", "x")], "k string, v string").write.option("header", True).csv(f"{scratch_dir}/bad")
    with pytest.raises(Exception, match="v: not a double: x"):
        read_csv(spark, f"{scratch_dir}/bad", types={"v": "double"}).collect()


def test_a_large_file_is_read_by_several_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "marks")
    write_csv(spark.range(200_000).selectExpr("id", "repeat('x', 20) AS text").coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        read = read_csv(spark, path)
        assert read.rdd.getNumPartitions() > 3
        assert read.distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_malformed_lines_are_kept_aside(spark, scratch_dir):
    # Made-up export with too few fields, too many, and a grade that is no number.
    lines = ["id,nombre,nota", "1,Ana,4.5", "2,Eva", '3,"Leo, jr.",3.0', "4,Iris,2.0,extra", "5,,nueve", '6,"",1.0']
    path = os.path.join(scratch_dir, "notas.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    for options in ({"types": {"id": "int", "nota": "double"}, "infer": False}, {"types": {"nota": "double"}}):
        rows, rejects = read_csv_with_rejects(spark, path, **options)
        assert_same_rows(rows.collect(), [(1, "Ana", 4.5), (3, "Leo, jr.", 3.0), (6, "", 1.0)])
        assert sorted(r["LINEA"] for r in rejects.collect()) == [lines[2], lines[4], lines[5]]
        assert rows.count() + rejects.count() == 6
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, path, infer=False).collect()
