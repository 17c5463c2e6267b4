"""Writing functions leave their input tables alone."""

import os
import shutil

import pytest

from academetrics import __main__ as command
from academetrics import schemas
from academetrics.operators.conform import write_conformed_tables
from academetrics.plans import jobs, ledger
from academetrics.sources.tables import refuse_overlap


@pytest.fixture()
def base(data_root, scratch_dir):
    for table in schemas.INPUT_TABLES:
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", scratch_dir)
    return scratch_dir


def test_outputs_over_inputs_are_refused(spark, base):
    before = sorted(os.listdir(base))
    assert command.main(["session_attendance", base, base]) == 1
    assert command.main(["session_attendance", base, f"{base}/../{os.path.basename(base)}/"]) == 1
    with pytest.raises(ValueError, match="refusing"):
        write_conformed_tables(spark, base, base)
    with pytest.raises(ValueError, match="refusing"):
        ledger.write_fact(jobs.feedback_fact(spark, base), base)
    assert sorted(os.listdir(base)) == before


def test_neighbouring_folders_are_allowed():
    refuse_overlap("/data/run/out", ["/data/run/in.parquet", "hdfs://a/data/run/out"])
    for output in ("hdfs://a/x", "hdfs://a/x/t.parquet/part", "hdfs://a/x/t.parquet"):
        with pytest.raises(ValueError, match="refusing"):
            refuse_overlap(output, ["hdfs://a/x/t.parquet"])
