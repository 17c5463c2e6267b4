"""Forecast of final grades from the first grading period.

A least-squares line per modality relates the final grade to the mean early
grade and the early attendance rate.  Enrolments are dealt to folds by their key,
and each is forecast by the lines of the other folds, so its own final grade never
shapes its forecast.  Only sums of products leave the tasks: one row for each
modality and fold reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academetrics import rules
from academetrics.operators.attendance import SESSION_KEY, STUDENT_KEY

FIRST_PERIOD = "C1"
EARLY_SESSIONS = 5
FOLDS = 10
ENROLMENT = ["MODALIDAD", "UID_GRUPO", "CLAVE_UNICA_ESTUDIANTE"]

# What the line is fitted on; a missing value is 0 and has a weight of its own.
_INPUTS = (
    "1D",
    "coalesce(_early, 0D)",
    "IF(_early IS NULL, 1D, 0D)",
    "coalesce(_attended, 0D)",
    "IF(_attended IS NULL, 1D, 0D)",
)


def early_grades(cells: DataFrame, activities: DataFrame) -> DataFrame:
    """Mean grade of each enrolment in the activities of the first period, with grades cut to the scale."""
    first = activities.filter(F.col("corte") == FIRST_PERIOD).select(F.col("uid_actividad").alias("UID_ACTIVIDAD")).distinct()
    grade = F.greatest(F.least("NOTA_CUANTITATIVA", F.lit(rules.MAX_GRADE)), F.lit(rules.MIN_GRADE)).cast("double")
    known = cells.filter(F.col("NOTA_CUANTITATIVA").isNotNull())
    return known.join(first, "UID_ACTIVIDAD", "left_semi").groupBy(*ENROLMENT).agg(F.avg(grade).alias("_early"))


def early_attendance(presence: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attendance rate of each enrolment key over the first sessions of its group."""
    early = sessions.filter(F.col("sesion") <= EARLY_SESSIONS).select(SESSION_KEY).distinct()
    rate = F.count_if("asistencia_bool") / F.count(F.lit(1))
    marks = presence.join(early, SESSION_KEY, "left_semi")
    return marks.groupBy(F.col(STUDENT_KEY).alias("CLAVE_UNICA_ESTUDIANTE")).agg(rate.alias("_attended"))


def final_grade_forecast(finals: DataFrame, grades: DataFrame, attendance: DataFrame) -> DataFrame:
    """PRONOSTICO, a forecast within the scale, next to the NOTA_FINAL of each enrolment.

    ``finals`` has one row per enrolment with its NOTA_FINAL, which may be null;
    ``grades`` and ``attendance`` come from :func:`early_grades` and
    :func:`early_attendance`.  Where the other folds have no final grade to learn
    from, the forecast is the middle of the scale.
    """
    fold = F.pmod(F.xxhash64(*ENROLMENT), F.lit(FOLDS)).cast("int").alias("_fold")
    known = finals.select(*ENROLMENT, "NOTA_FINAL", fold).join(grades, ENROLMENT, "left").join(attendance, "CLAVE_UNICA_ESTUDIANTE", "left")
    lines = finals.sparkSession.createDataFrame(_lines(known), f"MODALIDAD string, _fold int, {', '.join(f'_w{i} double' for i in range(len(_INPUTS)))}")
    value = " + ".join(f"_w{i} * {term}" for i, term in enumerate(_INPUTS))
    middle = (rules.MIN_GRADE + rules.MAX_GRADE) / 2
    forecast = F.greatest(F.least(F.coalesce(F.expr(value), F.lit(middle)), F.lit(rules.MAX_GRADE)), F.lit(rules.MIN_GRADE))
    return known.join(lines, ["MODALIDAD", "_fold"], "left").select(*ENROLMENT, "NOTA_FINAL", forecast.cast("double").alias("PRONOSTICO"))


def _lines(known: DataFrame) -> list[tuple]:
    """For each modality and fold, the weights learned from the other folds."""
    size = len(_INPUTS)
    terms = [*_INPUTS, "NOTA_FINAL"]
    products = [F.sum(F.expr(f"({a}) * ({b})")).alias(f"p{i}_{j}") for i, a in enumerate(_INPUTS) for j, b in enumerate(terms)]
    learnable = known.filter(F.col("NOTA_FINAL").between(rules.MIN_GRADE, rules.MAX_GRADE))
    sums: dict[str, dict[int, np.ndarray]] = {}
    for row in learnable.groupBy("MODALIDAD", "_fold").agg(*products).collect():
        sums.setdefault(row["MODALIDAD"], {})[row["_fold"]] = np.array(row[2:], float).reshape(size, size + 1)
    lines = []
    for modality, folds in sums.items():
        for fold in range(FOLDS):
            others = [own for other, own in folds.items() if other != fold]
            if others:
                total = np.sum(others, axis=0)
                # a trace of shrinkage keeps inputs that never vary from upsetting the solution
                weights = np.linalg.solve(total[:, :size] + 1e-6 * np.eye(size), total[:, size])
                lines.append((modality, fold, *weights.tolist()))
    return lines
