"""Publishing all reports at once, and declared-schema copies of the inputs."""

import os

import pytest

from academetrics import schemas
from academetrics.operators.conform import conform_schema, write_conformed_tables
from academetrics.plans import jobs
from academetrics.plans.publish import publish_reports, read_report
from academetrics.sources.tables import write_tables
from tests.helpers import assert_same_rows


def test_published_reports_equal_the_jobs(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    root = os.path.join(scratch_dir, "reports")
    counts = {r["INFORME"]: r["FILAS"] for r in publish_reports(spark, base, root).collect()}
    assert len(counts) == 34
    for name, rows in counts.items():
        stored = read_report(spark, root, name)
        job = getattr(jobs, name)(spark, base)
        assert stored.dtypes == job.dtypes, name
        assert stored.count() == rows
        assert_same_rows(stored.collect(), job.collect(), name)


def test_a_stopped_run_leaves_the_one_before(spark, data_root, scratch_dir, monkeypatch):
    from academetrics.plans import publish

    root = os.path.join(scratch_dir, "reports")
    with pytest.raises(FileNotFoundError, match="run_summary"):
        read_report(spark, root, "run_summary")
    short = {"run_summary": spark.range(3)}
    monkeypatch.setattr(publish, "_write_reports", lambda _, __, run: write_tables({f"{run}/{k}": v for k, v in short.items()}) and short)
    publish_reports(spark, os.path.join(data_root, "sf0.001"), root)
    monkeypatch.setattr(publish, "_write_reports", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish_reports(spark, os.path.join(data_root, "sf0.001"), root)
    assert read_report(spark, root, "run_summary").count() == 3


def test_conformed_tables_account_for_every_value(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    root = os.path.join(scratch_dir, "conformed")
    report = write_conformed_tables(spark, base, root).collect()
    assert len(report) == 74
    limits = {(r["TABLA"], r["COLUMNA"]): r["VIOLACIONES"] for r in jobs.check_types(spark, base).collect()}
    for row in report:
        found = limits.get((row["TABLA"], row["COLUMNA"].lower()))
        assert found is None or found == row["RECHAZADOS"], row
    for table in schemas.INPUT_TABLES:
        copy = spark.read.parquet(f"{root}/{table}.parquet")
        assert copy.columns == [name.upper() for name, _ in schemas.DECLARED_COLUMNS[table]]
        left_out = spark.read.parquet(f"{root}/left_out/{table}.parquet")
        assert copy.count() + left_out.count() == spark.read.parquet(f"{base}/{table}.parquet").count()


def test_values_that_do_not_fit_are_kept_aside(spark):
    # Made-up rows with an untidy header, NaN, grades too large or too precise
    # for decimal(3,2), a group code over 20 characters and a missing id.
    sheet = spark.createDataFrame(
        [("AM_1", "1", float("nan"), 45.0), ("AM_1", "2", 3.333, 3.33), ("A" * 21, "3", 1.0, 1.0), ("AM_1", None, 10.0, 1.0)],
        "` UID_GRUPO` string, id_estudiante string, quiz_1 double, idea double",
    )
    copy, rejects, left_out = conform_schema(sheet, schemas.ONSITE_SHEET)
    rows = {r["ID_ESTUDIANTE"]: r for r in copy.collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"]["QUIZ_1"] is None and rows["1"]["IDEA"] is None and rows["1"]["GRUPO_PROYECTO"] is None
    assert rows["2"]["QUIZ_1"] is None and str(rows["2"]["IDEA"]) == "3.33"
    assert sorted((r["COLUMNA"], r["VALOR"]) for r in rejects.collect()) == [
        ("IDEA", "45.0"), ("QUIZ_1", "10.0"), ("QUIZ_1", "3.333"), ("UID_GRUPO", "A" * 21),
    ]
    reasons = {r["id_estudiante"]: r["MOTIVOS"] for r in left_out.collect()}
    assert reasons == {"3": ["UID_GRUPO_NO_CABE"], None: ["ID_ESTUDIANTE_NULO"]}
