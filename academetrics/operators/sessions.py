"""The session registry checked against attendance: its groups, its doubles, its clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academetrics.operators.attendance import SESSION_KEY, STUDENT_KEY

# Sessions of a day or less are compared day by day; longer ones are rare and compared with all of their student's.
_DAY = "INTERVAL 1 DAY"


def registry_repairs(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """The group and the valid session of every registered session, by its attendance marks.

    UID_GRUPO is the group that most of the session's current marks name, or the
    registered one without marks.  Of sessions with the same group and number,
    the one with most marks is valid (UID_SESION_VIGENTE).  Ties go to the
    smallest text.  Marks are counted per session and group before any join.
    """
    current = log.groupBy(SESSION_KEY, STUDENT_KEY).agg(F.max(F.struct("registrado_en", "id", "uid_grupo"))["uid_grupo"].alias("_group"))
    per_group = current.groupBy(F.col(SESSION_KEY).alias("UID_SESION"), "_group").agg(F.count(F.lit(1)).alias("_n"))
    marked = per_group.groupBy("UID_SESION").agg(
        F.sum("_n").alias("_marks"), F.min(F.struct((-F.col("_n")).alias("n"), F.col("_group").alias("group")))["group"].alias("_group")
    )
    found = sessions.select(
        F.col("uid_sesion").alias("UID_SESION"), F.col("sesion").alias("SESION"), F.col("uid_grupo").alias("UID_GRUPO_REGISTRADO")
    ).join(marked, "UID_SESION", "left").select(
        "UID_SESION", "SESION", "UID_GRUPO_REGISTRADO", F.coalesce("_group", "UID_GRUPO_REGISTRADO").alias("UID_GRUPO"),
        F.coalesce("_marks", F.lit(0).cast("long")).alias("MARCAS"),
    )
    first = F.min(F.struct((-F.col("MARCAS")).alias("n"), F.col("UID_SESION").alias("id")))["id"]
    valid = found.groupBy("UID_GRUPO", "SESION").agg(first.alias("UID_SESION_VIGENTE"))
    return found.join(valid, ["UID_GRUPO", "SESION"], "left").select(
        "UID_SESION", "SESION", "UID_GRUPO_REGISTRADO", "UID_GRUPO", "MARCAS", F.coalesce("UID_SESION_VIGENTE", "UID_SESION").alias("UID_SESION_VIGENTE")
    )


def corrected_registry(sessions: DataFrame, repairs: DataFrame) -> DataFrame:
    """The valid sessions under their repaired group codes, with all their columns."""
    valid = repairs.filter("UID_SESION = UID_SESION_VIGENTE").select(F.col("UID_SESION").alias("uid_sesion"), F.col("UID_GRUPO").alias("_group"))
    joined = sessions.join(valid, "uid_sesion")
    return joined.select(*[F.col("_group").alias(c) if c == "uid_grupo" else F.col(c) for c in sessions.columns])


def overlapping_attendance(presence: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pairs of sessions at the same time in which one student was marked present.

    ``presence`` are the current marks.  A student's enrolments, whose keys
    differ after the last underscore, belong together.  Sessions without both
    times, or that don't end after they start, are left out; sessions that only
    touch don't overlap.  INICIO and FIN bound the time that both share.
    """
    times = sessions.filter("timestamp_inicio < timestamp_fin").select(
        SESSION_KEY, F.col("timestamp_inicio").alias("start"), F.col("timestamp_fin").alias("end")
    )
    student = F.regexp_replace(STUDENT_KEY, "_[^_]*$", "").alias("ID_ESTUDIANTE")
    present = presence.filter("asistencia_bool").select(student, SESSION_KEY).distinct()
    attended = present.join(times, SESSION_KEY).withColumn("long", F.expr(f"end - start > {_DAY}"))
    one = attended.select("ID_ESTUDIANTE", *[F.col(c).alias(f"{c}_1") for c in (SESSION_KEY, "start", "end", "long")])
    two = attended.select("ID_ESTUDIANTE", *[F.col(c).alias(f"{c}_2") for c in (SESSION_KEY, "start", "end", "long")])
    in_order = F.expr(f"start_2 < end_1 AND (start_1 < start_2 OR start_1 = start_2 AND {SESSION_KEY}_1 < {SESSION_KEY}_2)")

    # A short session that starts later starts on one of the two days of the earlier one.
    days = F.explode(F.expr("sequence(to_date(start_1), to_date(end_1))")).alias("_day")
    short = one.filter("NOT long_1").select("*", days).join(
        two.filter("NOT long_2").withColumn("_day", F.to_date("start_2")), ["ID_ESTUDIANTE", "_day"]
    ).drop("_day")
    pairs = short.filter(in_order)
    for first, second in (("long_1", "true"), ("NOT long_1", "long_2")):
        pairs = pairs.unionByName(one.filter(first).join(two.filter(second), "ID_ESTUDIANTE").filter(in_order))
    return pairs.select(
        "ID_ESTUDIANTE", F.col(f"{SESSION_KEY}_1").alias("UID_SESION_1"), F.col(f"{SESSION_KEY}_2").alias("UID_SESION_2"),
        F.col("start_2").alias("INICIO"), F.least("end_1", "end_2").alias("FIN"),
    )
