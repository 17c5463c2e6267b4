"""Command line: write one report, or every report, of a table folder.

    python -m academetrics REPORT BASE_DIR OUT_DIR [--master local[*]]
    python -m academetrics publish BASE_DIR OUT_DIR
    python -m academetrics conform BASE_DIR OUT_DIR
    python -m academetrics decide BASE_DIR OUT_DIR
    python -m academetrics repair BASE_DIR OUT_DIR
    python -m academetrics list

``REPORT`` is the name of a job in ``academetrics.plans.jobs``; its result
is written as Parquet to ``OUT_DIR``, replacing earlier output.  Three jobs
keep a table of their own: ``feedback_fact`` also logs its summary,
``load_fact_table`` delivers to the stored fact in ``OUT_DIR/fact`` and writes
``OUT_DIR/quarantine``, and ``attendance_log_conform`` merges the log into the
stored one in ``OUT_DIR``.  ``decide`` adds the teachers' decisions of ``BASE_DIR`` to
the stored fact that ``load_fact_table`` keeps in ``OUT_DIR``, and ``repair`` writes the
corrected session registry and the fact rebuilt on it.
An output folder that holds an input table, or lies in one, is refused.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from academetrics import schemas
from academetrics.operators.attendance import upsert_attendance_table
from academetrics.operators.conform import write_conformed_tables
from academetrics.plans import jobs, ledger
from academetrics.plans.fact_store import add_decisions
from academetrics.plans.publish import publish_reports
from academetrics.plans.registry import repair_session_registry
from academetrics.session import build_session, scratch_scope
from academetrics.sources.tables import read_table, refuse_overlap, table_path

# Commands that write tables of their own and are no report.
WRITING_COMMANDS = ("publish", "conform", "decide", "repair")


def report_names() -> list[str]:
    """Jobs taking ``(spark, base_dir)`` and returning a report."""
    names = []
    for name, func in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or func.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(func).parameters) == ["spark", "base_dir"]:
            names.append(name)
    return sorted(names)


def write_report(spark: SparkSession, report: str, base_dir: str, out_dir: str) -> None:
    """Write one report, or the tables a writing command keeps, to ``out_dir``."""
    if report == "publish":
        for row in publish_reports(spark, base_dir, out_dir).toLocalIterator():
            logging.info("%s: %d rows", row["INFORME"], row["FILAS"])
    elif report == "conform":
        for row in write_conformed_tables(spark, base_dir, out_dir).filter("RECHAZADOS > 0").toLocalIterator():
            logging.warning("%s.%s: %d values do not fit", row["TABLA"], row["COLUMNA"], row["RECHAZADOS"])
    elif report == "decide":
        add_decisions(f"{out_dir}/fact", read_table(spark, base_dir, schemas.DECISIONS), read_table(spark, base_dir, schemas.DICTIONARY))
    elif report == "repair":
        repair_session_registry(spark, base_dir, out_dir)
    elif report == "feedback_fact":
        ledger.write_fact(jobs.feedback_fact(spark, base_dir), out_dir)
    elif report == "load_fact_table":
        jobs.write_fact_table(spark, base_dir, f"{out_dir}/fact", f"{out_dir}/quarantine")
    elif report == "attendance_log_conform":
        upsert_attendance_table(out_dir, read_table(spark, base_dir, schemas.ATTENDANCE))
    else:
        getattr(jobs, report)(spark, base_dir).write.mode("overwrite").parquet(out_dir)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m academetrics")
    parser.add_argument("report", help=f"a report name, 'list' or one of {', '.join(WRITING_COMMANDS)}")
    parser.add_argument("base_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("out_dir", nargs="?", help="where to write the result")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s: %(message)s")

    if args.report == "list":
        print("\n".join(report_names()))
        return 0
    if not args.base_dir or not args.out_dir:
        parser.error("BASE_DIR and OUT_DIR are required")

    if args.report not in (*report_names(), *WRITING_COMMANDS):
        parser.error(f"unknown report {args.report!r}; see 'list'")
    try:
        refuse_overlap(args.out_dir, [table_path(args.base_dir, name) for name in schemas.INPUT_TABLES])
    except ValueError as exc:
        logging.error("stopped: %s", exc)
        return 1

    spark = build_session(master=args.master)
    try:
        with scratch_scope(spark):
            write_report(spark, args.report, args.base_dir, args.out_dir.rstrip("/"))
        logging.info("%s written to %s", args.report, args.out_dir)
        return 0
    except FileNotFoundError as exc:
        logging.error("stopped: %s", exc)
        return 1


if __name__ == "__main__":
    sys.exit(main())
