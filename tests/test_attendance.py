"""Attendance conforming, rates, rankings and statistics on small built inputs."""

import datetime as dt

from academetrics.operators import attendance as att
from tests.helpers import normalize

LOG_SCHEMA = (
    "id long, fecha date, uid_sesion string, clave_unica_estudiante string, nombre string, "
    "uid_grupo string, asistencia_bool boolean, origen_dato string, registrado_en timestamp_ntz"
)
DAY = dt.date(2026, 2, 2)


def _mark(i, session, student, present, minute, origin="LMS"):
    return (i, DAY, session, student, None, "G_1", present, origin, dt.datetime(2026, 2, 2, 9, minute))


def _log(spark):
    rows = [
        _mark(1, "S1", "A_1", False, 0),
        _mark(1, "S1", "A_1", False, 0),  # delivered twice
        _mark(2, "S1", "A_1", True, 30, "CORRECCION"),  # later correction
        _mark(3, "S1", "B_1", True, 5),
        _mark(5, "S1", "C_1", False, 7),
        _mark(4, "S1", "C_1", True, 7),  # same time, larger id wins
        _mark(6, "S2", "A_1", False, 1),
        _mark(7, "S2", "B_1", True, 1),
        _mark(8, "S9", "Z_1", True, 1),  # session and student absent from the registries
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_conform_keeps_the_current_mark(spark):
    conformed = att.conform_attendance(_log(spark))
    got = {(r["uid_sesion"], r["clave_unica_estudiante"]): (r["id"], r["asistencia_bool"])
           for r in conformed.collect()}
    assert got == {
        ("S1", "A_1"): (2, True),
        ("S1", "B_1"): (3, True),
        ("S1", "C_1"): (5, False),
        ("S2", "A_1"): (6, False),
        ("S2", "B_1"): (7, True),
        ("S9", "Z_1"): (8, True),
    }
    assert conformed.columns == _log(spark).columns


def test_conform_is_idempotent_and_mergeable(spark):
    log = _log(spark)
    once = att.conform_attendance(log)
    assert normalize(att.conform_attendance(once).collect()) == normalize(once.collect())
    first, second = log.filter("id % 2 = 0"), log.filter("id % 2 = 1")
    merged = att.conform_attendance(att.conform_attendance(first).unionByName(second))
    assert normalize(merged.collect()) == normalize(once.collect())


def _sessions(spark, rows):
    return spark.createDataFrame(
        rows, "UID_SESION string, ASISTENTES long, INSCRITOS long, TASA_ASISTENCIA double"
    )


def test_reports_do_not_depend_on_partitioning(spark):
    log = _log(spark)
    students = spark.createDataFrame([("A_1", "V"), ("C_1", "P")], "clave_unica string, modalidad string")
    results = []
    for parts in (1, 3, 7):
        shuffled = log.repartition(parts)
        rates = att.student_attendance(att.current_presence(shuffled), students)
        results.append(normalize(rates.collect()))
        results.append(normalize(att.session_attendance(att.conform_attendance(shuffled)).collect()))
    assert results[0::2] == [results[0]] * 3
    assert results[1::2] == [results[1]] * 3
