"""Repair the session registry from attendance, and rebuild the fact on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from academetrics import schemas
from academetrics.operators.ordering import materialize
from academetrics.operators.sessions import corrected_registry, registry_repairs
from academetrics.plans import ledger
from academetrics.session import scratch_path, scratch_scope
from academetrics.sources.tables import read_tables, refuse_overlap, table_path

REPAIRS = "repairs"
