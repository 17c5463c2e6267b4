"""The stored fact keeps ids and assigned codes, and records what each delivery changed."""

import datetime
import os

import pytest

from academetrics import __main__ as command
from academetrics.operators.decisions import KEY
from academetrics.plans import jobs
from academetrics.plans.fact_store import (
    add_decisions, current_fact, grade_versions, load_delivery, refused_decisions,
)
from academetrics.sources.tables import read_table
from tests.helpers import assert_same_rows

ROWS = (
    "UID_SESION string, CLAVE_UNICA_ESTUDIANTE string, UID_ACTIVIDAD string, NOTA_CUANTITATIVA decimal(3,2), "
    "IMPACTO_REAL decimal(6,4), COD_FEEDBACK_ESTIMADO string"
)
DECISIONS = (
    "id long, uid_sesion string, clave_unica_estudiante string, uid_actividad string, cod_feedback string, "
    "decidido_en timestamp_ntz"
)


def _grades(spark, grades):
    """Made-up fact rows of one activity: student to grade."""
    text = ", ".join(f"('S1', '{student}', 'A1', {grade}, {grade} / 10, 'X|Y')" for student, grade in grades.items())
    if not text:
        return spark.createDataFrame([], ROWS)
    rows = spark.sql(f"SELECT * FROM VALUES {text} AS t(a, b, c, d, e, f)")
    return rows.toDF(*[part.split()[0] for part in ROWS.split(", ")]).selectExpr(
        "UID_SESION", "CLAVE_UNICA_ESTUDIANTE", "UID_ACTIVIDAD", "CAST(NOTA_CUANTITATIVA AS decimal(3,2))",
        "CAST(IMPACTO_REAL AS decimal(6,4))", "COD_FEEDBACK_ESTIMADO",
    )


def _decisions(spark, *rows):
    """Made-up decisions: id, student, code, day."""
    filled = [(i, "S1", student, "A1", code, datetime.datetime(2026, 3, day)) for i, student, code, day in rows]
    return spark.createDataFrame(filled, DECISIONS)


def _codes(spark, store):
    return {r["CLAVE_UNICA_ESTUDIANTE"]: r["COD_FEEDBACK"] for r in current_fact(spark, store).collect()}


def _ids(spark, store):
    return {r["CLAVE_UNICA_ESTUDIANTE"]: r["ID"] for r in current_fact(spark, store).collect()}


@pytest.fixture()
def dictionary(spark):
    return spark.createDataFrame([("X",), ("Y",)], "cod_feedback string")


def test_codes_outlive_an_absence_and_wait_for_their_grade(spark, scratch_dir, dictionary):
    store = f"{scratch_dir}/fact"
    load_delivery(store, _grades(spark, {"ana": 3, "eva": 4}))
    add_decisions(store, _decisions(spark, (1, "ana", "X", 1), (2, "leo", "Y", 1), (3, "eva", "Z", 1)), dictionary)
    assert _codes(spark, store) == {"ana": "X", "eva": None}
    assert [r["cod_feedback"] for r in refused_decisions(spark, store).collect()] == ["Z"]
    ids = _ids(spark, store)
    load_delivery(store, _grades(spark, {}))
    assert _codes(spark, store) == {}
    load_delivery(store, _grades(spark, {"ana": 3, "eva": 4, "leo": 2}))
    assert _codes(spark, store) == {"ana": "X", "eva": None, "leo": "Y"}
    again = _ids(spark, store)
    assert len(set(again.values())) == 3 and {k: again[k] for k in ids} == ids


def test_the_latest_decision_counts(spark, scratch_dir, dictionary):
    store = f"{scratch_dir}/fact"
    load_delivery(store, _grades(spark, {"ana": 3}))
    steps = [
        ((5, "ana", "Y", 9), "Y"),
        ((1, "ana", "X", 2), "Y"),  # older, though it arrives later
        ((6, "ana", "X", 9), "X"),  # the larger id of the same time
        ((7, "ana", "no such code", 10), "X"),
        ((8, "ana", None, 11), None),  # withdrawn
    ]
    for decision, expected in steps:
        for _ in range(2):
            add_decisions(store, _decisions(spark, decision), dictionary)
            assert _codes(spark, store) == {"ana": expected}
    assert refused_decisions(spark, store).count() == 1


def test_versions_follow_the_deliveries(spark, scratch_dir):
    store = f"{scratch_dir}/fact"

    def versions():
        return sorted(
            (r["CLAVE_UNICA_ESTUDIANTE"], float(r["NOTA_CUANTITATIVA"]), r["DESDE"], r["HASTA"]) for r in grade_versions(spark, store).collect()
        )

    load_delivery(store, _grades(spark, {"ana": 3, "eva": 4, "leo": 2}), 1)
    load_delivery(store, _grades(spark, {"ana": 3, "eva": 5}), 2)
    after_two = [("ana", 3.0, 1, None), ("eva", 4.0, 1, 2), ("eva", 5.0, 2, None), ("leo", 2.0, 1, 2)]
    assert versions() == after_two
    load_delivery(store, _grades(spark, {"ana": 1, "leo": 2}), 3)  # a mistaken delivery ...
    load_delivery(store, _grades(spark, {"ana": 3, "leo": 2}), 3)  # ... corrected
    expected = [
        ("ana", 3.0, 1, None), ("eva", 4.0, 1, 2), ("eva", 5.0, 2, 3), ("leo", 2.0, 1, 2), ("leo", 2.0, 3, None),
    ]
    assert versions() == expected
    load_delivery(store, _grades(spark, {"ana": 3, "leo": 2}), 3)
    assert versions() == expected
    ids = {(r["CLAVE_UNICA_ESTUDIANTE"], r["ID"]) for r in grade_versions(spark, store).collect()}
    assert len(ids) == 3
    with pytest.raises(ValueError, match="older"):
        load_delivery(store, _grades(spark, {}), 2)


def test_a_key_of_a_corrected_delivery_keeps_its_id(spark, scratch_dir):
    store = f"{scratch_dir}/fact"
    load_delivery(store, _grades(spark, {"ana": 3}), 1)
    load_delivery(store, _grades(spark, {"ana": 3, "leo": 2}), 2)
    ids = _ids(spark, store)
    load_delivery(store, _grades(spark, {"ana": 3, "eva": 5}), 2)  # leo was a mistake
    assert _ids(spark, store)["eva"] not in ids.values()
    load_delivery(store, _grades(spark, {"ana": 3, "leo": 4}), 3)
    assert _ids(spark, store) == ids


def test_a_rebuild_without_students_loses_no_code(spark, data_root, scratch_dir):
    base, store = os.path.join(data_root, "sf0.001"), f"{scratch_dir}/fact"
    accepted = jobs.load_fact_table(spark, base)
    load_delivery(store, accepted)
    add_decisions(store, read_table(spark, base, "feedback_decisions"), read_table(spark, base, "feedback_dictionary"))
    full = current_fact(spark, store).collect()
    assert sum(r["COD_FEEDBACK"] is not None for r in full) > 100
    load_delivery(store, accepted.limit(0))
    load_delivery(store, accepted)
    assert_same_rows(current_fact(spark, store).collect(), full)
    assert_same_rows(current_fact(spark, store).select(*KEY).collect(), accepted.select(*KEY).collect())


def test_a_missing_store_is_named(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        current_fact(spark, f"{scratch_dir}/nowhere")


def test_commands_keep_the_stored_fact(spark, data_root, scratch_dir):
    base, out = os.path.join(data_root, "sf0.001"), f"{scratch_dir}/kept"
    for report in ("decide", "load_fact_table"):  # decisions may come first
        assert command.main([report, base, out]) == 0
    stored = current_fact(spark, f"{out}/fact")
    assert stored.where("COD_FEEDBACK IS NOT NULL").count() > 100
    assert stored.count() + spark.read.parquet(f"{out}/quarantine").count() == jobs.feedback_fact(spark, base).count()
