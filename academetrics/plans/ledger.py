"""The feedback ledger: wide grade sheets to the student-by-activity fact.

One lazy plan: load both sheets, unpivot them to one row per grade cell,
resolve the activity (subject, modality, activity), resolve the session
(group code, session number as text), weight the grade, band it and attach
the candidate feedback codes of its subject and band.  The only data that
moves between nodes is the session lookup and the small candidate table;
the grade rows stream through the scan, the unpivot and the joins.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from academetrics import rules
from academetrics.operators.enrich import (
    join_activities,
    join_sessions,
    project_fact,
    weighted_impact,
)
from academetrics.operators.feedback import estimate_feedback, feedback_candidates
from academetrics.operators.reshape import long_grades, union_modalities
from academetrics.operators.sheets import load_grade_matrix
from academetrics.sources.csv import read_csv, write_csv
from academetrics.sources.tables import refuse_overlap

log = logging.getLogger(__name__)


def long_grade_table(online_sheet: DataFrame, onsite_sheet: DataFrame) -> DataFrame:
    """Both sheets loaded, unpivoted and recoded, appended by column name."""
    online = long_grades(load_grade_matrix(online_sheet), rules.ONLINE_ACTIVITY_MAP, rules.ONLINE)
    onsite = long_grades(load_grade_matrix(onsite_sheet), rules.ONSITE_ACTIVITY_MAP, rules.ONSITE)
    return union_modalities(online, onsite)


def enriched_grades(
    online_sheet: DataFrame,
    onsite_sheet: DataFrame,
    catalog: DataFrame,
    sessions: DataFrame,
    dictionary: DataFrame,
) -> DataFrame:
    """Every grade row with activity, session, impact, band and candidate codes."""
    long = long_grade_table(online_sheet, onsite_sheet)
    with_activity = join_activities(long, catalog)
    with_session = join_sessions(with_activity, sessions)
    weighted = weighted_impact(with_session)
    return estimate_feedback(weighted, feedback_candidates(dictionary))


def feedback_fact(
    online_sheet: DataFrame,
    onsite_sheet: DataFrame,
    catalog: DataFrame,
    sessions: DataFrame,
    dictionary: DataFrame,
) -> DataFrame:
    """The seven-column feedback fact."""
    return project_fact(enriched_grades(online_sheet, onsite_sheet, catalog, sessions, dictionary))


def _summary_counts() -> list[Column]:
    is_ok = F.col("COD_FEEDBACK_ESTIMADO") == F.lit(rules.EXCELENTE_CODES)
    return [F.count(F.lit(1)).alias("FILAS"), F.count_if(F.coalesce(is_ok, F.lit(False))).alias("GEN_OK")]


def run_summary(fact: DataFrame) -> DataFrame:
    """Rows written, rows whose estimate is exactly GEN_OK, and their percentage."""
    return fact.agg(*_summary_counts()).withColumn(
        "PORCENTAJE_GEN_OK", F.try_divide(F.col("GEN_OK") * F.lit(100.0), F.col("FILAS"))
    )


def write_fact(fact: DataFrame, path: str) -> dict[str, float]:
    """Write the fact as one Parquet table replacing the previous run; log the summary.

    The rows are counted while they are written, so the table is not read
    again.  A path that overlaps the fact's inputs is refused.
    """
    refuse_overlap(path, fact.inputFiles())
    counts = Observation()
    fact.observe(counts, *_summary_counts()).write.mode("overwrite").parquet(path)
    rows, ok = counts.get["FILAS"], counts.get["GEN_OK"]
    summary = {"rows": rows, "gen_ok": ok, "gen_ok_pct": 100.0 * ok / rows if rows else None}
    share = f"{summary['gen_ok_pct']:.1f}%" if rows else "n/a"
    log.info("fact written to %s: %d rows | GEN_OK: %d (%s)", path, rows, ok, share)
    return summary


def export_fact_csv(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact as one headed CSV dataset at ``path`` and read it back.

    Earlier output at ``path`` is replaced.  The returned rows come from the
    written files, read by header with the two numeric columns as doubles.
    """
    write_csv(fact.select(*rules.FACT_COLUMNS), path)
    numeric = {"NOTA_CUANTITATIVA": "double", "IMPACTO_REAL": "double"}
    read = read_csv(fact.sparkSession, path, types=numeric, infer=False, multiline=True)
    return read.select(
        *[F.col(c).cast(numeric.get(c, "string")).alias(c) for c in rules.FACT_COLUMNS]
    )
