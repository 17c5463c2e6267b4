"""Surrogate ids, the declared fact table and its quarantine."""

from pyspark.sql import functions as F
from academetrics.operators.ordering import with_surrogate_ids
from academetrics.operators.quality import exact_duplicates, quality_summary
from tests.helpers import normalize

FACT_SCHEMA = (
    "UID_SESION string, CLAVE_UNICA_ESTUDIANTE string, UID_ACTIVIDAD string, "
    "NOTA_CUANTITATIVA double, IMPACTO_REAL double, COD_FEEDBACK string, COD_FEEDBACK_ESTIMADO string"
)
ROWS = [
    ("S1", "A_1", "ACT1", 4.0, 0.4, None, "X"),
    ("S1", "A_1", "ACT1", 4.0, 0.4, None, "X"),  # exact copy: both rows repeat the key
    ("S1", "B_1", "ACT1", 5.5, 0.55, None, None),  # out of range
    ("S1", "C_1", "ACT1", 3.333, 0.3333, None, "X"),  # three decimals
    (None, "D_1", "ACT1", 3.0, 0.3, None, "X"),  # no session
    ("S1", "E_1", "ACT1", None, None, None, None),  # no grade
    ("S9", "F_1", "ACT1", 3.0, 0.3, None, "SIN_CODIGO_DISPONIBLE"),  # unknown session
    ("S1", "G_1", "ACT1", 3.0, 0.3, None, "X"),  # unknown student
    ("S1", "H_1", "ACT1", 2.0, 0.2, None, "X"),  # valid
]


def _inputs(spark):
    fact = spark.createDataFrame(ROWS, FACT_SCHEMA).repartition(3)
    sessions = spark.createDataFrame([("S1",)], "uid_sesion string")
    students = spark.createDataFrame(
        [(k,) for k in ["A_1", "B_1", "C_1", "D_1", "E_1", "F_1", "H_1", "H_1"]], "clave_unica string"
    )
    activities = spark.createDataFrame([("ACT1",)], "uid_actividad string")
    return fact, sessions, students, activities


def test_surrogate_ids_are_unique_and_keep_the_rows(spark):
    fact = _inputs(spark)[0]
    with_ids = with_surrogate_ids(fact)
    rows = with_ids.collect()
    ids = [r["ID"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ROWS)
    assert normalize([tuple(r)[1:] for r in rows]) == normalize(ROWS)
    assert with_ids.schema["ID"].dataType.simpleString() == "bigint"


def test_loading_moves_no_fact_rows(spark, data_root):
    """The stored rows are checked where they lie: no join or count deals them out by key."""
    import os

    from academetrics.plans import jobs

    loaded = jobs.load_fact_table(spark, os.path.join(data_root, "sf0.01"))
    assert loaded.count() > 10_000
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_quality_summary_counts_copies_as_invalid(spark):
    fact, _, students, _ = _inputs(spark)
    row = quality_summary(fact, students).first()
    assert row["TOTAL_FILAS"] == len(ROWS)
    # Valid: H_1, plus C_1 (precision is a load rule) and F_1 (its session is
    # present, if unregistered); copies, out-of-range, missing parts and
    # unregistered students are not.
    assert row["FILAS_VALIDAS"] == 3
    assert row["FILAS_SIN_CODIGO"] == 1
    dups = exact_duplicates(fact).collect()
    assert [r["VECES"] for r in dups] == [2]


def test_hot_copy_group_reduces_before_the_shuffle(spark):
    hot = spark.createDataFrame([ROWS[0]], FACT_SCHEMA).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("_i")
    ).drop("_i")
    fact = hot.unionByName(_inputs(spark)[0])
    plan = exact_duplicates(fact)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert exact_duplicates(fact).filter("CLAVE_UNICA_ESTUDIANTE = 'A_1'").first()["VECES"] == 3002


def test_fact_table_and_quarantine_are_written_once(spark, data_root, scratch_dir):
    import os

    from academetrics.plans import jobs
    from academetrics.plans.fact_store import current_fact

    base = os.path.join(data_root, "sf0.001")
    table, quarantine = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "quarantine")
    jobs.write_fact_table(spark, base, table, quarantine)
    accepted = current_fact(spark, table)
    rejected = spark.read.parquet(quarantine)
    assert accepted.count() + rejected.count() == jobs.feedback_fact(spark, base).count()
    assert accepted.select("ID").distinct().count() == accepted.count()
    assert rejected.filter(F.size("MOTIVOS") == 0).count() == 0


def test_written_fact_logs_its_summary(spark, data_root, scratch_dir, caplog):
    import logging
    import os

    from academetrics.plans import jobs, ledger

    base = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch_dir, "fact_run")
    with caplog.at_level(logging.INFO, logger="academetrics.plans.ledger"):
        summary = ledger.write_fact(jobs.feedback_fact(spark, base), path)
        summary_again = ledger.write_fact(jobs.feedback_fact(spark, base), path)
    assert summary == summary_again
    assert summary["rows"] == spark.read.parquet(path).count()
    assert any("GEN_OK" in record.getMessage() for record in caplog.records)
