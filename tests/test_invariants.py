"""Counting laws that tie the reports to their inputs, on the stored tables."""

import os

from pyspark.sql import functions as F

from academetrics.plans import jobs


def test_long_rows_are_mapped_cells_of_kept_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    kept = jobs.drop_missing_ids(spark, base).groupBy("MODALIDAD").count().collect()
    per_modality = {r["MODALIDAD"]: r["count"] for r in kept}
    expected = 8 * per_modality["V"] + 10 * per_modality["P"]
    assert jobs.union_modalities(spark, base).count() == expected
    assert jobs.join_activities(spark, base).count() == expected
    # Sessions registered twice for one group and number add rows to the fact.
    assert jobs.feedback_fact(spark, base).count() >= expected


def test_histogram_and_crosstab_count_every_known_student(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rates = jobs.student_attendance(spark, base)
    known = rates.filter(F.col("MODALIDAD").isin("V", "P"))
    in_range = known.filter(F.col("TASA_ASISTENCIA").between(0, 1)).count()
    histogram_total = jobs.attendance_histogram(spark, base).agg(F.sum("ESTUDIANTES")).first()[0]
    assert histogram_total == in_range
    crosstab = jobs.risk_crosstab(spark, base).agg(F.sum(F.col("V") + F.col("P"))).first()[0]
    assert crosstab == known.filter(F.col("RIESGO").isNotNull()).count()
    totals = jobs.risk_totals(spark, base).collect()
    assert abs(sum(r["PROPORCION"] for r in totals) - 1.0) < 1e-12
    running = jobs.risk_running_counts(spark, base).collect()
    assert all(r["FIN"] == r["INICIO"] + r["N"] for r in running)


def test_quality_gaps_add_up(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    gaps = jobs.feedback_gaps(spark, base).agg(F.sum("FILAS")).first()[0]
    assert gaps == jobs.quality_summary(spark, base).first()["FILAS_SIN_CODIGO"]
    fallback = jobs.session_fallback(spark, base)
    flagged = fallback.filter("SESION_RESPALDO").count()
    assert flagged == jobs.feedback_fact(spark, base).filter("UID_SESION IS NULL").count()
