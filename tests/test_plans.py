"""Physical plans: no Python in batch jobs, no cartesian products, pruned scans."""

import os

import pytest

from academetrics.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "feedback_fact",
        "quality_summary",
        "check_foreign_keys",
        "student_attendance",
        "attendance_vs_grade",
        "grade_audit_trail",
        "load_fact_table",
    ],
)
def test_batch_jobs_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.session_attendance(spark, os.path.join(data_root, "sf0.001"))
    log_scan = [line for line in _plan(df).split("\n") if "attendance_log" in line]
    assert log_scan and all("nombre" not in line and "origen_dato" not in line for line in log_scan)
    per_student = jobs.student_mean_grade(spark, os.path.join(data_root, "sf0.001"))
    sheet_scan = [line for line in _plan(per_student).split("\n") if "grade_sheet_online" in line]
    assert sheet_scan and all("nota_final" not in line and "nombre" not in line for line in sheet_scan)


def test_missing_table_names_its_path(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="grade_sheet_online"):
        jobs.feedback_fact(spark, scratch_dir)


def test_marks_are_sorted_only_after_they_are_dealt_out(spark, data_root):
    """A task sorts its share of the pairs, not whole file splits."""
    plan = _plan(jobs.attendance_log_conform(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
