"""Registry repairs, overlapping attendance and grade forecasts on hand-worked rows."""

import datetime as dt

import pytest
from academetrics.operators import forecast
from academetrics.operators.sessions import corrected_registry, overlapping_attendance, registry_repairs

LOG = "id long, uid_sesion string, clave_unica_estudiante string, uid_grupo string, registrado_en timestamp_ntz"


def _marks(session, group, students, first=0):
    day = dt.datetime(2026, 2, 2)
    return [(first + i, session, f"{who}_1", group, day) for i, who in enumerate(students)]


def test_registry_repairs(spark):
    # Made-up sessions: S2 has a letter O in its group, S3 repeats S1, and S4 was never held.
    sessions = spark.createDataFrame([("S1", "AM_10", 1), ("S2", "AM_1O", 2), ("S3", "AM_10", 1), ("S4", "AM_1O", 4)], "uid_sesion string, uid_grupo string, sesion int")
    log = [*_marks("S1", "AM_10", "abc"), *_marks("S2", "AM_10", "abc"), *_marks("S2", "AM_99", "de", 10), *_marks("S3", "AM_10", "d")]
    log.append((99, "S3", "d_1", "AM_10", dt.datetime(2026, 2, 3)))  # a correction is no further mark
    repairs = registry_repairs(sessions, spark.createDataFrame(log, LOG))
    assert sorted(tuple(row) for row in repairs.collect()) == [
        ("S1", 1, "AM_10", "AM_10", 3, "S1"),
        ("S2", 2, "AM_1O", "AM_10", 5, "S2"),
        ("S3", 1, "AM_10", "AM_10", 1, "S1"),
        ("S4", 4, "AM_1O", "AM_1O", 0, "S4"),
    ]
    assert sorted(tuple(row) for row in corrected_registry(sessions, repairs).collect()) == [("S1", "AM_10", 1), ("S2", "AM_10", 2), ("S4", "AM_1O", 4)]


def test_overlapping_attendance(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour)

    times = {
        "A": (at(1, 8), at(1, 10)), "B": (at(1, 9), at(1, 11)), "C": (at(1, 9), at(1, 12)), "D": (at(1, 12), at(1, 13)),
        "E": (at(1, 23), at(2, 1)), "F": (at(2, 0), at(2, 2)), "LONG": (at(1, 9), at(9, 9)), "BACK": (at(1, 10), at(1, 9)), "OPEN": (at(1, 8), None),
    }
    sessions = spark.createDataFrame([(k, *v) for k, v in times.items()], "uid_sesion string, timestamp_inicio timestamp_ntz, timestamp_fin timestamp_ntz")
    marks = [("ana_1", s, True) for s in ("A", "B", "C", "D", "BACK", "OPEN")] + [("ana_2", "A", True), ("eva_1", "A", True), ("eva_1", "B", False)]
    marks += [("leo_1", "E", True), ("leo_7", "F", True), ("ida", "LONG", True), ("ida", "F", True), ("ida", "A", True), ("ida", "B", True)]
    got = overlapping_attendance(spark.createDataFrame(marks, "clave_unica_estudiante string, uid_sesion string, asistencia_bool boolean"), sessions)
    assert sorted(tuple(row) for row in got.collect()) == sorted([
        ("ana", "A", "B", at(1, 9), at(1, 10)), ("ana", "A", "C", at(1, 9), at(1, 10)), ("ana", "B", "C", at(1, 9), at(1, 11)),
        ("leo", "E", "F", at(2, 0), at(2, 1)),
        ("ida", "A", "B", at(1, 9), at(1, 10)), ("ida", "A", "LONG", at(1, 9), at(1, 10)), ("ida", "B", "LONG", at(1, 9), at(1, 11)), ("ida", "LONG", "F", at(2, 0), at(2, 2)),
    ])


@pytest.fixture()
def enrolments(spark):
    """Made up for the test: the final grade is half the early grade, plus one, plus the attendance rate."""
    rows = [("V", "G_1", f"{i}_1", 1 + (i % 9) / 2, (i * 7 % 5) / 4) for i in range(300)]
    grades = spark.createDataFrame([(*r[:4],) for r in rows], "MODALIDAD string, UID_GRUPO string, CLAVE_UNICA_ESTUDIANTE string, _early double")
    rates = spark.createDataFrame([(r[2], r[4]) for r in rows], "CLAVE_UNICA_ESTUDIANTE string, _attended double")
    return [(*r[:3], 1 + r[3] / 2 + r[4]) for r in rows], grades, rates


def test_forecasts_learn_from_others_only(spark, enrolments):
    finals, grades, rates = enrolments
    schema = "MODALIDAD string, UID_GRUPO string, CLAVE_UNICA_ESTUDIANTE string, NOTA_FINAL double"

    def forecasts(rows):
        found = forecast.final_grade_forecast(spark.createDataFrame(rows, schema), grades, rates).collect()
        return {row["CLAVE_UNICA_ESTUDIANTE"]: row["PRONOSTICO"] for row in found}

    got = forecasts(finals)
    assert all(abs(got[key] - final) < 1e-3 for _, _, key, final in finals)
    changed = [(*finals[0][:3], 0.0), *finals[1:], ("V", "G_1", "new_1", None), ("P", "G_2", "other_2", None)]
    again = forecasts(changed)
    assert again["0_1"] == pytest.approx(got["0_1"]) and again["1_1"] != got["1_1"]
    assert 0 <= again["new_1"] <= 5 and again["other_2"] == 2.5
    assert forecasts([]) == {}
