"""The streaming attendance counts equal the batch reports, across a restart."""

import datetime as dt
import os
import time

from academetrics.operators import attendance as att
from academetrics.streaming.attendance import stream_session_counts, stream_student_rates
from tests.helpers import assert_same_rows

SCHEMA = (
    "id long, fecha date, uid_sesion string, clave_unica_estudiante string, nombre string, "
    "uid_grupo string, asistencia_bool boolean, origen_dato string, registrado_en timestamp_ntz"
)


def _mark(i, session, student, present, day, hour=9):
    return (
        i, dt.date(2026, 2, 2), session, student, None, "G_1", present, "LMS",
        dt.datetime(2026, 2, day, hour),
    )


FIRST = [
    _mark(1, "S1", "A_1", False, 2),
    _mark(2, "S1", "B_1", True, 2),
    _mark(3, "S2", "A_1", True, 9),
    _mark(3, "S2", "A_1", True, 9),  # delivered twice
]
SECOND = [
    _mark(4, "S1", "A_1", True, 20),  # correction recorded late
    _mark(5, "S1", "B_1", False, 1),  # older than the current mark: ignored
    _mark(6, "S2", "C_1", False, 9),
    _mark(3, "S2", "A_1", True, 9),  # a third copy in a later file
]


def test_stream_matches_batch_after_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "arrivals")
    state = os.path.join(scratch_dir, "state")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    first = stream_session_counts(spark, source, spark.createDataFrame(FIRST, SCHEMA).schema, state)
    assert_same_rows(first.collect(), [("S1", 1, 2, 0.5), ("S2", 1, 1, 1.0)], "first run")

    spark.createDataFrame(SECOND, SCHEMA).repartition(2).write.mode("append").parquet(source)
    schema = spark.createDataFrame(FIRST, SCHEMA).schema
    again = stream_session_counts(spark, source, schema, state)
    everything = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    expected = att.session_attendance(att.conform_attendance(everything)).collect()
    assert_same_rows(again.collect(), expected, "after restart")

    students = spark.createDataFrame([("A_1", "V"), ("B_1", "P")], "clave_unica string, modalidad string")
    rates = stream_student_rates(spark, source, schema, students, os.path.join(scratch_dir, "s2"))
    batch = att.student_attendance(att.conform_attendance(everything), students).collect()
    assert_same_rows(rates.collect(), batch, "student rates")


def test_large_ids_decide_ties_exactly(spark, scratch_dir):
    """A correction recorded at the same time wins by its larger id, far above 2 ** 53."""
    big = 1 << 60
    marks = [_mark(big, "S1", "A_1", False, 2), _mark(big, "S1", "B_1", True, 2)]
    later = [_mark(big + 9, "S1", "A_1", True, 2), _mark(big - 9, "S1", "B_1", False, 2), _mark(big + 1, "S1", "C_1", False, 2)]
    source, state = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")
    schema = spark.createDataFrame(marks, SCHEMA).schema
    for batch, expected in ((marks, ("S1", 1, 2, 0.5)), (later, ("S1", 2, 3, 2 / 3))):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        assert_same_rows(stream_session_counts(spark, source, schema, state).collect(), [expected], "ties")


def test_missing_times_and_marks_count_as_in_the_batch(spark, scratch_dir):
    """A mark without a time is the earliest one; a null mark is not attended."""
    marks = [_mark(1, "S1", "A_1", True, 2), _mark(2, "S1", "B_1", None, 2), _mark(3, "S1", "C_1", True, 2)]
    marks += [(*_mark(9, "S1", student, False, 2)[:-1], None) for student in ("A_1", "B_1", "D_1")]
    source, state = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")
    rows = spark.createDataFrame(marks, SCHEMA)
    rows.repartition(3).write.parquet(source)
    got = stream_session_counts(spark, source, rows.schema, state, files_per_trigger=1)
    assert_same_rows(got.collect(), att.session_attendance(att.conform_attendance(rows)).collect())
    assert got.first()["ASISTENTES"] == 2


def test_many_pairs_take_no_code_for_each(spark, scratch_dir):
    """200,000 pairs, each corrected once in a later file, are counted within a minute."""
    source, state = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")
    for correction in (0, 1):
        marks = spark.range(200_000).selectExpr(
            f"id * 2 + {correction} AS id", "DATE '2026-02-02' AS fecha", "concat('S', id % 5000) AS uid_sesion",
            "concat('A_', id) AS clave_unica_estudiante", "CAST(NULL AS STRING) AS nombre", "'G_1' AS uid_grupo",
            f"id % 2 = {correction} AS asistencia_bool", "'LMS' AS origen_dato", "TIMESTAMP_NTZ '2026-02-02 09:00:00' AS registrado_en",
        )
        marks.coalesce(1).write.mode("append").parquet(source)
    began = time.monotonic()
    got = stream_session_counts(spark, source, marks.schema, state, files_per_trigger=1)
    assert time.monotonic() - began < 60
    assert_same_rows(got.collect(), [(f"S{i}", 40 * (i % 2), 40, float(i % 2)) for i in range(5000)])

    students = spark.createDataFrame([("A_0", "V")], "clave_unica string, modalidad string")
    began = time.monotonic()
    rates = stream_student_rates(spark, source, marks.schema, students, state, files_per_trigger=1)
    assert time.monotonic() - began < 60
    counted = {(row["TASA_ASISTENCIA"], row["RIESGO"]): row["count"] for row in rates.groupBy("TASA_ASISTENCIA", "RIESGO").count().collect()}
    assert counted == {(0.0, "Crítico"): 100_000, (1.0, "Bajo"): 100_000}
