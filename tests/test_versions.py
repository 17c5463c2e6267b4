"""Stored tables change in one step, and a merge rewrites only the buckets it touches."""

import os

import pytest

from academetrics.operators.ordering import materialize
from academetrics.session import scratch_scope


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_a_scope_removes_its_own_scratch_folders_only(spark):
    outside = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        inside = materialize(outside, "inside")
        folder = os.path.dirname(inside.inputFiles()[0].removeprefix("file:").replace("//", "/"))
        with scratch_scope(spark):
            materialize(inside, "nested")
        assert inside.count() == 3 and os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert outside.count() == 3
