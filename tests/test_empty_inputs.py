"""Every report stays well defined when its inputs hold no rows."""

import os
from academetrics.operators import quality
from academetrics.plans import ledger


def _empty(spark, data_root, table):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")).limit(0)


def test_empty_sheets_give_an_empty_fact_and_null_shares(spark, data_root):
    t = {n: _empty(spark, data_root, n) for n in (
        "grade_sheet_online", "grade_sheet_onsite", "activity_catalog", "session_registry",
        "feedback_dictionary", "student_registry",
    )}
    fact = ledger.feedback_fact(
        t["grade_sheet_online"], t["grade_sheet_onsite"], t["activity_catalog"],
        t["session_registry"], t["feedback_dictionary"],
    )
    assert fact.count() == 0
    summary = ledger.run_summary(fact).first()
    assert (summary["FILAS"], summary["GEN_OK"], summary["PORCENTAJE_GEN_OK"]) == (0, 0, None)
    q = quality.quality_summary(fact, t["student_registry"]).first()
    assert (q["TOTAL_FILAS"], q["FILAS_VALIDAS"], q["PORCENTAJE_VALIDAS"], q["FILAS_SIN_CODIGO"]) == (0, 0, None, 0)
