"""Publish every report as its own dataset from one run.

The enriched grades and the current attendance marks are computed once and
kept in scratch folders for the run; the fact, the session counts and the
student rates are written as reports and read back by the reports built on
them.  The ledger joins and the attendance aggregation therefore run once
however many reports use them, and all reports describe the same rows.  Readers
see all reports of one run or of the run before, also after a stop half-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics import schemas
from academetrics.operators import attendance as att
from academetrics.operators import enrich, quality, reports
from academetrics.plans import jobs, ledger
from academetrics.session import scratch_path, scratch_scope
from academetrics.sources.tables import read_tables, refuse_overlap, table_path, write_tables
from academetrics.sources.versions import commit, latest, new_folder


def publish_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report of one run to ``out_dir`` and count its rows.

    The run replaces the one before in one step, once all its reports are
    written; :func:`read_report` reads the latest.  Without ``out_dir`` the
    reports go to a new folder under the session's checkpoint folder.  Returns
    one row per report, read from the written datasets: INFORME, its name, and
    FILAS, its rows (0 for an empty report).
    """
    root = (out_dir or scratch_path(spark, "reports")).rstrip("/")
    refuse_overlap(root, [table_path(base_dir, table) for table in schemas.INPUT_TABLES])
    before, run = latest(spark, root), new_folder("run")
    with scratch_scope(spark):
        published = _write_reports(spark, base_dir, f"{root}/{run}")
    commit(spark, root, before, {name: f"{run}/{name}" for name in published})
    counts = None
    for name, df in published.items():
        part = df.agg(F.lit(name).alias("INFORME"), F.count(F.lit(1)).alias("FILAS"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A report of the latest complete run published to ``out_dir``."""
    folder = latest(spark, out_dir).parts.get(name)
    if folder is None:
        raise FileNotFoundError(f"no published report {name!r} in {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{folder}")


def _write_reports(spark: SparkSession, base_dir: str, run_dir: str) -> dict[str, DataFrame]:
    """Every report by name, written to ``run_dir`` and read back."""
    t = read_tables(spark, base_dir, schemas.INPUT_TABLES)
    published: dict[str, DataFrame] = {}

    def publish(frames: dict[str, DataFrame]) -> list[DataFrame]:
        written = write_tables({f"{run_dir}/{name}": df for name, df in frames.items()})
        published.update(zip(frames, written.values()))
        return list(written.values())

    fact_inputs = (schemas.ONLINE_SHEET, schemas.ONSITE_SHEET, schemas.ACTIVITIES, schemas.SESSIONS, schemas.DICTIONARY)
    enriched, presence = write_tables(
        {
            scratch_path(spark, "enriched-grades"): ledger.enriched_grades(*[t[name] for name in fact_inputs]),
            scratch_path(spark, "current-presence"): att.current_presence(t[schemas.ATTENDANCE]),
        }
    ).values()
    fact, per_session, rates = publish(
        {
            "feedback_fact": enrich.project_fact(enriched),
            "session_attendance": att.session_attendance(presence),
            "student_attendance": att.student_attendance(presence, t[schemas.STUDENTS]),
        }
    )
    means, crosstab = publish(
        {"student_mean_grade": att.student_mean_grade(fact), "risk_crosstab": reports.risk_crosstab(rates)}
    )
    pairs, ordered = publish(
        {
            "attendance_vs_grade": att.attendance_vs_grade(rates, means),
            "order_risk_classes": reports.order_risk_classes(crosstab),
        }
    )
    with_fact = {**t, schemas.FACT: fact}
    publish(
        {
            "run_summary": ledger.run_summary(fact),
            "quality_summary": quality.quality_summary(fact, t[schemas.STUDENTS]),
            "unmatched_activities": quality.unmatched_activities(enriched),
            "orphan_sessions": quality.orphan_sessions(enriched),
            "unknown_students": quality.unknown_students(fact, t[schemas.STUDENTS]),
            "grades_out_of_range": quality.grades_out_of_range(fact),
            "exact_duplicates": quality.exact_duplicates(fact),
            "feedback_gaps": quality.feedback_gaps(enriched),
            "check_not_null": quality.check_not_null(t),
            "check_primary_keys": quality.check_primary_keys(t),
            "check_unique": quality.check_unique(with_fact),
            "check_foreign_keys": quality.check_foreign_keys(with_fact),
            "check_predicates": quality.check_predicates(with_fact),
            "check_types": jobs.check_types(spark, base_dir),
            "grade_audit_trail": jobs.grade_audit_trail(spark, base_dir),
            "session_count_reconciliation": att.session_count_reconciliation(t[schemas.SESSIONS], per_session),
            "students_at_risk": att.students_at_risk(rates),
            "top_bottom_sessions": reports.top_bottom_sessions(per_session),
            "order_rankings": reports.order_rankings(per_session),
            "attendance_by_modality": reports.attendance_by_modality(rates),
            "attendance_histogram": reports.attendance_histogram(rates),
            "risk_totals": reports.risk_totals(ordered),
            "risk_running_counts": reports.risk_running_counts(ordered),
            "correlation_global": reports.correlation_global(pairs),
            "correlation_by_modality": reports.correlation_by_modality(pairs),
            "linear_fit": reports.linear_fit(pairs),
            "trend_line": reports.trend_line(reports.linear_fit(pairs)),
        }
    )
    return published
