"""Attendance: the conformed log and per-session and per-student rates.

The raw log may deliver a mark twice, correct a mark later with the opposite
value, or record it days late.  The conformed log keeps one current mark per
(session, student): the latest ``registrado_en``, ties going to the larger
``id``.  Picking it is a ``max`` over a struct.  Rates are grouped in a second aggregation that is again combined on
the map side, so a very large session or group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academetrics import rules
from academetrics.functions.scales import risk_class
from academetrics.sources.versions import BUCKETS, Version, merge_buckets

SESSION_KEY = "uid_sesion"
STUDENT_KEY = "clave_unica_estudiante"


def conform_attendance(log: DataFrame) -> DataFrame:
    """One current mark per (session, student), every column of that mark unchanged.

    Idempotent, and merging batches with the same rule gives the same rows.
    Picking the mark sorts whole rows, so they are dealt out by pair first: a task
    then sorts its share of the pairs, not all that one file split holds.
    """
    keys = (SESSION_KEY, STUDENT_KEY)
    order = ["registrado_en", "id"]
    rest = [c for c in log.columns if c not in (*keys, *order)]
    best = log.repartition(*keys).groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*[c if c in keys else F.col(f"_best.{c}").alias(c) for c in log.columns])


def current_presence(log: DataFrame) -> DataFrame:
    """(session, student, asistencia_bool) of each pair's current mark.

    The narrow form of :func:`conform_attendance` for the rate reports: the
    aggregate carries only the ordering key and the mark, so the scan reads
    four columns and the aggregation buffers stay small.
    """
    best = F.max(F.struct("registrado_en", "id", "asistencia_bool")).alias("_best")
    return log.groupBy(SESSION_KEY, STUDENT_KEY).agg(best).select(
        SESSION_KEY, STUDENT_KEY, F.col("_best.asistencia_bool").alias("asistencia_bool")
    )


def session_attendance(conformed: DataFrame) -> DataFrame:
    """Per session: attendees, logged students and participation rate.

    ``conformed`` holds one current mark per (session, student), such as
    :func:`conform_attendance` or :func:`current_presence` returns.
    """
    counts = conformed.groupBy(SESSION_KEY).agg(
        F.count_if(F.col("asistencia_bool")).alias("ASISTENTES"),
        F.count(F.lit(1)).alias("INSCRITOS"),
    )
    return counts.select(
        F.col(SESSION_KEY).alias("UID_SESION"),
        "ASISTENTES",
        "INSCRITOS",
        (F.col("ASISTENTES") / F.col("INSCRITOS")).alias("TASA_ASISTENCIA"),
    )


def registry_modality(students: DataFrame) -> DataFrame:
    """One modality per enrolment key (the smallest when registry rows disagree)."""
    return students.groupBy(F.col("clave_unica").alias("CLAVE_UNICA_ESTUDIANTE")).agg(
        F.min("modalidad").alias("MODALIDAD")
    )


def attendance_rates(conformed: DataFrame) -> DataFrame:
    """Per enrolment key: the share of its logged sessions that it attended."""
    return conformed.groupBy(F.col(STUDENT_KEY).alias("CLAVE_UNICA_ESTUDIANTE")).agg(
        (F.count_if(F.col("asistencia_bool")) / F.count(F.lit(1))).alias("TASA_ASISTENCIA")
    )


def student_attendance(conformed: DataFrame, students: DataFrame) -> DataFrame:
    """Per enrolment key: attendance rate over its logged sessions, modality, risk."""
    joined = attendance_rates(conformed).join(registry_modality(students), "CLAVE_UNICA_ESTUDIANTE", "left")
    return joined.select(
        "CLAVE_UNICA_ESTUDIANTE",
        "MODALIDAD",
        "TASA_ASISTENCIA",
        risk_class("TASA_ASISTENCIA").alias("RIESGO"),
    )


def classify_risk(rates: DataFrame, rate_column: str = "TASA_ASISTENCIA") -> DataFrame:
    """Distinct rates with their risk class."""
    distinct = rates.select(F.col(rate_column).alias("TASA_ASISTENCIA")).distinct()
    return distinct.withColumn("RIESGO", risk_class("TASA_ASISTENCIA"))


def students_at_risk(student_rates: DataFrame) -> DataFrame:
    """Students whose risk class is critical or moderate, modality kept."""
    return student_rates.filter(
        F.col("RIESGO").isin(rules.RISK_CRITICAL, rules.RISK_MODERATE)
    )


def student_mean_grade(fact: DataFrame) -> DataFrame:
    """Per enrolment key of the fact: number of grades and their plain mean."""
    keyed = fact.filter(F.col("CLAVE_UNICA_ESTUDIANTE").isNotNull())
    return keyed.groupBy("CLAVE_UNICA_ESTUDIANTE").agg(
        F.count("NOTA_CUANTITATIVA").alias("NOTAS"),
        F.avg("NOTA_CUANTITATIVA").alias("NOTA_PROMEDIO"),
    )


def student_history(conformed: DataFrame, grades: DataFrame) -> DataFrame:
    """Each student's sessions: the mark, attendance rate and risk to date, and the grades.

    ``conformed`` are the current attendance marks; ``grades`` are fact rows,
    of which those without a student key are skipped.  One row per (student,
    session) found in either.  The rate to date covers all of the student's
    marks up to and including that day; marks are counted per student and day
    first, so the running totals pass over days, not marks.
    """
    student, day = F.col(STUDENT_KEY), F.col("fecha")
    daily = conformed.filter(day.isNotNull()).groupBy(student.alias("_student"), day.alias("_day")).agg(
        F.count_if("asistencia_bool").alias("_attended"), F.count(F.lit(1)).alias("_logged")
    )
    so_far = Window.partitionBy("_student").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    to_date = daily.select(
        "_student", "_day", (F.sum("_attended").over(so_far) / F.sum("_logged").over(so_far)).alias("TASA_A_LA_FECHA")
    )
    marks = conformed.join(to_date, student.eqNullSafe(F.col("_student")) & (day == F.col("_day")), "left").select(
        student.alias("CLAVE_UNICA_ESTUDIANTE"),
        F.col(SESSION_KEY).alias("UID_SESION"),
        day.alias("FECHA"),
        F.col("asistencia_bool").alias("ASISTENCIA"),
        "TASA_A_LA_FECHA",
        F.when(F.col("TASA_A_LA_FECHA").isNotNull(), risk_class("TASA_A_LA_FECHA")).alias("RIESGO"),
    )
    earned = (
        grades.filter(F.col("CLAVE_UNICA_ESTUDIANTE").isNotNull())
        .groupBy("CLAVE_UNICA_ESTUDIANTE", "UID_SESION")
        .agg(F.count("NOTA_CUANTITATIVA").alias("NOTAS"), F.round(F.sum("IMPACTO_REAL"), 4).alias("IMPACTO"))
    )
    return marks.join(earned, ["CLAVE_UNICA_ESTUDIANTE", "UID_SESION"], "full").withColumn(
        "NOTAS", F.coalesce("NOTAS", F.lit(0).cast("long"))
    )


def attendance_vs_grade(student_rates: DataFrame, mean_grades: DataFrame) -> DataFrame:
    """Students present in both reports: modality, attendance rate and mean grade."""
    return student_rates.join(mean_grades, "CLAVE_UNICA_ESTUDIANTE", "inner").select(
        "CLAVE_UNICA_ESTUDIANTE", "MODALIDAD", "TASA_ASISTENCIA", "NOTA_PROMEDIO"
    )


def session_count_reconciliation(sessions: DataFrame, per_session: DataFrame) -> DataFrame:
    """Stored session counts next to the counts of the conformed log."""
    log_counts = per_session.select(
        F.col("UID_SESION").alias("uid_sesion"),
        F.col("ASISTENTES").alias("ASISTENTES_LOG"),
        F.col("INSCRITOS").alias("INSCRITOS_LOG"),
    )
    joined = sessions.select("uid_sesion", "asistentes", "inscritos").join(
        log_counts, "uid_sesion", "left"
    )
    attendees = F.coalesce(F.col("ASISTENTES_LOG"), F.lit(0).cast("long"))
    enrolled = F.coalesce(F.col("INSCRITOS_LOG"), F.lit(0).cast("long"))
    stored_a = F.col("asistentes")
    stored_i = F.col("inscritos")
    matches = F.when(stored_a.isNull() | stored_i.isNull(), F.lit(None).cast("boolean")).otherwise(
        (stored_a.cast("long") == attendees) & (stored_i.cast("long") == enrolled)
    )
    return joined.select(
        F.col("uid_sesion").alias("UID_SESION"),
        stored_a.alias("ASISTENTES_REGISTRO"),
        stored_i.alias("INSCRITOS_REGISTRO"),
        attendees.alias("ASISTENTES_LOG"),
        enrolled.alias("INSCRITOS_LOG"),
        matches.alias("COINCIDE"),
    )


def upsert_attendance_table(table_dir: str, batch: DataFrame, buckets: int = BUCKETS) -> Version:
    """Merge a batch of marks into the conformed log stored at ``table_dir``.

    The log is kept in hash buckets of its (session, student) key, and only the
    buckets that the batch touches are written anew.  Merging a batch again
    changes no row.
    """

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return conform_attendance(stored.unionByName(new))

    return merge_buckets(table_dir, batch, (SESSION_KEY, STUDENT_KEY), merge, buckets)


def attendance_by_group(log: DataFrame, students: DataFrame) -> DataFrame:
    """Per class group and modality: students, mean attendance rate and risk mix.

    A student's rate within a group is taken over the group's current marks
    of that student (the group code the current mark carries).  Students are
    aggregated per (group, modality) with map-side combining, so one very
    large group costs one partial row per task.
    """
    best = F.max(F.struct("registrado_en", "id", "uid_grupo", "asistencia_bool")).alias("_best")
    current = log.groupBy(SESSION_KEY, STUDENT_KEY).agg(best).select(
        STUDENT_KEY,
        F.col("_best.uid_grupo").alias("UID_GRUPO"),
        F.col("_best.asistencia_bool").alias("asistencia_bool"),
    )
    rates = current.groupBy("UID_GRUPO", F.col(STUDENT_KEY).alias("CLAVE_UNICA_ESTUDIANTE")).agg(
        (F.count_if(F.col("asistencia_bool")) / F.count(F.lit(1))).alias("TASA_ASISTENCIA")
    )
    with_modality = rates.join(registry_modality(students), "CLAVE_UNICA_ESTUDIANTE", "left")
    rate = F.col("TASA_ASISTENCIA")
    return with_modality.groupBy("UID_GRUPO", "MODALIDAD").agg(
        F.count(F.lit(1)).alias("ESTUDIANTES"),
        F.avg(rate).alias("TASA_PROMEDIO"),
        F.count_if(rate < rules.CRITICAL_RISK).alias("CRITICOS"),
        F.count_if((rate >= rules.CRITICAL_RISK) & (rate < rules.MODERATE_RISK)).alias("MODERADOS"),
        F.count_if(rate >= rules.MODERATE_RISK).alias("BAJOS"),
    )
