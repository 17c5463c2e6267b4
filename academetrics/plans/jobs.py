"""Whole jobs: each reads a folder of stored tables and returns one report.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` (one Parquet dataset per table) and returns a lazy DataFrame;
nothing is collected.  Jobs that share an intermediate result (the feedback
fact, the conformed attendance log) build it with the same plan, so each job
can also run on its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics import rules, schemas
from academetrics.operators import attendance as att
from academetrics.operators import decisions, enrich, feedback, forecast, loading, quality, reports, reshape, sheets
from academetrics.operators import sessions as registry
from academetrics.operators.ordering import materialize, with_surrogate_ids
from academetrics.plans import ledger
from academetrics.plans.fact_store import load_delivery
from academetrics.sources.tables import read_table, read_tables


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


_SESSION_TABLES = (schemas.ONLINE_SHEET, schemas.ONSITE_SHEET, schemas.ACTIVITIES, schemas.SESSIONS)
_FACT_TABLES = (*_SESSION_TABLES, schemas.DICTIONARY)


def _fact_inputs(
    spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, ...]:
    loaded = tables if tables is not None else read_tables(spark, base_dir, _FACT_TABLES)
    return tuple(loaded[name] for name in _FACT_TABLES)


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.enriched_grades(*_fact_inputs(spark, base_dir))


def _fact(spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    return ledger.feedback_fact(*_fact_inputs(spark, base_dir, tables))


def _long(spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    t = tables if tables is not None else _sheets(spark, base_dir)
    return ledger.long_grade_table(t[schemas.ONLINE_SHEET], t[schemas.ONSITE_SHEET])


def _with_activity(
    spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    t = tables if tables is not None else read_tables(
        spark, base_dir, (schemas.ONLINE_SHEET, schemas.ONSITE_SHEET, schemas.ACTIVITIES)
    )
    return enrich.join_activities(_long(spark, base_dir, t), t[schemas.ACTIVITIES])


def _with_session(
    spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The fact's rows before impact and candidate codes, for jobs that use neither."""
    t = tables if tables is not None else read_tables(
        spark,
        base_dir,
        _SESSION_TABLES,
    )
    return enrich.join_sessions(_with_activity(spark, base_dir, t), t[schemas.SESSIONS])


def _sheets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, base_dir, [schemas.ONLINE_SHEET, schemas.ONSITE_SHEET])


def _loaded_sheet_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of both sheets with an id, cleaned, tagged with their modality."""
    parts = []
    for table, modality in ((schemas.ONLINE_SHEET, rules.ONLINE), (schemas.ONSITE_SHEET, rules.ONSITE)):
        loaded = sheets.clean_ids(
            sheets.drop_missing_ids(sheets.normalize_headers(_t(spark, base_dir, table)))
        )
        parts.append(loaded.select(F.lit(modality).alias("MODALIDAD"), "UID_GRUPO", "ID_ESTUDIANTE"))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------- the feedback fact


def feedback_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The student-by-activity fact: session, weighted impact, candidate codes."""
    return _fact(spark, base_dir)


def project_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched grades projected to the seven fact columns."""
    return enrich.project_fact(_enriched(spark, base_dir))


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and normalised column names of both grade sheets."""
    return sheets.header_report(spark, _sheets(spark, base_dir))


def drop_missing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows that carry a student id, before cleaning."""
    parts = []
    for table, modality in ((schemas.ONLINE_SHEET, rules.ONLINE), (schemas.ONSITE_SHEET, rules.ONSITE)):
        kept = sheets.drop_missing_ids(sheets.normalize_headers(_t(spark, base_dir, table)))
        parts.append(kept.select(F.lit(modality).alias("MODALIDAD"), "UID_GRUPO", "ID_ESTUDIANTE"))
    return parts[0].unionByName(parts[1])


def clean_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw student id with its cleaned form."""
    raw = None
    for table in (schemas.ONLINE_SHEET, schemas.ONSITE_SHEET):
        ids = sheets.normalize_headers(_t(spark, base_dir, table)).select(
            F.col("ID_ESTUDIANTE").alias("ID_ORIGEN")
        )
        raw = ids if raw is None else raw.unionByName(ids)
    distinct = raw.filter(F.col("ID_ORIGEN").isNotNull()).distinct()
    return distinct.withColumn("ID_LIMPIO", F.col("ID_ORIGEN")).transform(
        lambda df: sheets.clean_ids(df, "ID_LIMPIO")
    )


def load_grade_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The in-person sheet loaded: normalised headers, id rows only, ids cleaned."""
    return sheets.load_grade_matrix(_t(spark, base_dir, schemas.ONSITE_SHEET))


def split_group_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct group code split into subject and group number."""
    codes = None
    for df in _sheets(spark, base_dir).values():
        part = sheets.normalize_headers(df).select("UID_GRUPO")
        codes = part if codes is None else codes.unionByName(part)
    distinct = codes.filter(F.col("UID_GRUPO").isNotNull()).distinct()
    return reshape.split_group_key(distinct)


def enrollment_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each graded enrolment's key from the cleaned id and the group number."""
    return reshape.with_enrollment_key(_loaded_sheet_ids(spark, base_dir))


def normalize_session_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session registry reduced to its lookup key."""
    return enrich.normalize_session_key(_t(spark, base_dir, schemas.SESSIONS))


def unpivot_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The in-person sheet as one row per student and activity cell."""
    matrix = sheets.load_grade_matrix(_t(spark, base_dir, schemas.ONSITE_SHEET))
    return reshape.unpivot_grades(matrix, rules.ONSITE_ACTIVITY_MAP)


def recode_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online grade cells with their activity code and modality."""
    matrix = sheets.load_grade_matrix(_t(spark, base_dir, schemas.ONLINE_SHEET))
    return reshape.long_grades(matrix, rules.ONLINE_ACTIVITY_MAP, rules.ONLINE)


def union_modalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online and in-person long grades appended by column name."""
    return _long(spark, base_dir)


def join_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long grades with activity id, weight and session number."""
    return _with_activity(spark, base_dir)


def join_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long grades with their resolved session."""
    return _with_session(spark, base_dir)


def weighted_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each grade weighted by its activity weight, rounded half-even to 4 places."""
    return enrich.weighted_impact(_with_activity(spark, base_dir)).select(
        "CLAVE_UNICA_ESTUDIANTE", "UID_ACTIVIDAD", "NOTA_CUANTITATIVA", "PESO", "IMPACTO_REAL"
    )


def grade_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct grade value with its band."""
    grades = (
        _long(spark, base_dir)
        .select("NOTA_CUANTITATIVA")
        .filter(F.col("NOTA_CUANTITATIVA").isNotNull())
        .distinct()
    )
    return enrich.with_grade_band(grades)


def feedback_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate codes of the six bands for every dictionary subject."""
    return feedback.feedback_candidates(_t(spark, base_dir, schemas.DICTIONARY))


def estimate_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long grades with band and candidate codes."""
    candidates = feedback.feedback_candidates(_t(spark, base_dir, schemas.DICTIONARY))
    estimated = feedback.estimate_feedback(_long(spark, base_dir), candidates)
    return estimated.select(
        "MODALIDAD",
        "CLAVE_UNICA_ESTUDIANTE",
        "MATERIA",
        "ACTIVIDAD",
        "NOTA_CUANTITATIVA",
        "TRAMO",
        "COD_FEEDBACK_ESTIMADO",
    )


def session_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact with unresolved sessions under a flagged placeholder."""
    return enrich.session_fallback(_fact(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the fact, GEN_OK rows and their percentage."""
    return ledger.run_summary(_fact(spark, base_dir))


def filter_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary codes with coefficient exactly 0.20."""
    dictionary = _t(spark, base_dir, schemas.DICTIONARY)
    return feedback.filter_coefficient_equal(dictionary, Decimal("0.20")).select(
        "cod_feedback", "materia", "coef_impacto", "fila_origen"
    )


def filter_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary codes with coefficient from 0.40 to 0.50 inclusive."""
    dictionary = _t(spark, base_dir, schemas.DICTIONARY)
    return feedback.filter_coefficient_between(dictionary, Decimal("0.40"), Decimal("0.50")).select(
        "cod_feedback", "materia", "coef_impacto", "fila_origen"
    )


def surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact with a unique 64-bit ID per row."""
    return with_surrogate_ids(_fact(spark, base_dir))


def _classified_fact(spark: SparkSession, base_dir: str, ids: bool = True) -> DataFrame:
    tables = read_tables(spark, base_dir, (*_FACT_TABLES, schemas.STUDENTS))
    return _classify(_fact(spark, base_dir, tables), tables, ids)


def _classify(fact: DataFrame, tables: dict[str, DataFrame], ids: bool) -> DataFrame:
    registries = [tables[name] for name in (schemas.SESSIONS, schemas.STUDENTS, schemas.ACTIVITIES)]
    if ids:
        return loading.classify_stored_rows(with_surrogate_ids(fact), *registries)
    return loading.classify_fact_rows(fact, *registries)


def load_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows accepted by the declared table, typed as declared."""
    return loading.accepted_rows(_classified_fact(spark, base_dir))


def fact_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows the declared table rejects, with their reasons."""
    return loading.quarantined_rows(_classified_fact(spark, base_dir))


def write_fact_table(spark: SparkSession, base_dir: str, store_dir: str, quarantine_dir: str) -> None:
    """Deliver the accepted rows to the stored fact and write the rest to quarantine.

    Both come from one classified set of rows written once, so every input
    row lands in exactly one of the two tables.  Grades that the store knows
    keep their ID and the code that their teacher chose.
    """
    classified = materialize(_classified_fact(spark, base_dir, ids=False), "classified-fact")
    loading.quarantined_rows(classified).write.mode("overwrite").parquet(quarantine_dir)
    load_delivery(store_dir, loading.accepted_rows(classified))


def feedback_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One letter per enrolment with the messages of the codes that teachers chose."""
    t = read_tables(spark, base_dir, (*_FACT_TABLES, schemas.STUDENTS, schemas.DECISIONS))
    accepted = loading.accepted_rows(_classify(_fact(spark, base_dir, t), t, ids=False))
    usable, _ = decisions.split_by_dictionary(t[schemas.DECISIONS], t[schemas.DICTIONARY])
    return decisions.feedback_letters(
        decisions.with_codes(accepted, decisions.latest_codes(usable)),
        t[schemas.STUDENTS],
        t[schemas.DICTIONARY],
        t[schemas.ACTIVITIES],
        t[schemas.SESSIONS],
    )


def estimate_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the candidate codes held the one the teacher chose, per subject and band."""
    t = read_tables(spark, base_dir, (*_FACT_TABLES, schemas.DECISIONS))
    enriched = ledger.enriched_grades(*_fact_inputs(spark, base_dir, t))
    return decisions.estimate_review(enriched, decisions.latest_codes(t[schemas.DECISIONS]))


def grade_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored final grade next to the sum of weighted cells, per enrolment."""
    return _audit_trail(read_tables(spark, base_dir, (schemas.ONLINE_SHEET, schemas.ONSITE_SHEET, schemas.ACTIVITIES)))


def _audit_trail(t: dict[str, DataFrame]) -> DataFrame:
    catalog = t[schemas.ACTIVITIES]
    cells = []
    rows = []
    for table, modality in ((schemas.ONLINE_SHEET, rules.ONLINE), (schemas.ONSITE_SHEET, rules.ONSITE)):
        matrix = sheets.load_grade_matrix(t[table])
        long = reshape.long_grades(matrix, rules.ACTIVITY_MAPS[modality], modality)
        cells.append(enrich.weighted_impact(enrich.join_activities(long, catalog)))
        keyed = reshape.with_enrollment_key(matrix)
        rows.append(
            keyed.select(
                F.lit(modality).alias("MODALIDAD"), "UID_GRUPO", "CLAVE_UNICA_ESTUDIANTE", "NOTA_FINAL"
            )
        )
    all_cells = cells[0].unionByName(cells[1])
    all_rows = rows[0].unionByName(rows[1])
    return loading.grade_audit_trail(all_cells, all_rows)


# ------------------------------------------------------------------- quality


def unmatched_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet activities that resolve to no catalog activity."""
    return quality.unmatched_activities(_with_activity(spark, base_dir))


def orphan_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded activities whose session is not registered."""
    return quality.orphan_sessions(_with_session(spark, base_dir))


def orphan_session_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered sessions that the groups of orphan sessions really attended."""
    t = read_tables(spark, base_dir, (*_SESSION_TABLES, schemas.ATTENDANCE))
    return quality.orphan_session_matches(
        quality.orphan_sessions(_with_session(spark, base_dir, t)),
        t[schemas.SESSIONS],
        att.conform_attendance(t[schemas.ATTENDANCE]),
    )


def _fact_and_students(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = read_tables(spark, base_dir, (*_FACT_TABLES, schemas.STUDENTS))
    return _fact(spark, base_dir, tables), tables[schemas.STUDENTS]


def unknown_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded enrolment keys missing from the student registry."""
    t = read_tables(spark, base_dir, (*_SESSION_TABLES, schemas.STUDENTS))
    return quality.unknown_students(_with_session(spark, base_dir, t), t[schemas.STUDENTS])


def grades_out_of_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with a grade outside the 0 to 5 scale."""
    return quality.grades_out_of_range(_fact(spark, base_dir))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows identical in every column, with their count."""
    return quality.exact_duplicates(_fact(spark, base_dir))


def feedback_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without an estimable code by subject and band."""
    return quality.feedback_gaps(_enriched(spark, base_dir))


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline data-quality figures of the fact."""
    return quality.quality_summary(*_fact_and_students(spark, base_dir))


def _inputs_and_fact(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    tables = read_tables(spark, base_dir, schemas.INPUT_TABLES)
    no_code = F.lit(None).cast("string")
    tables[schemas.FACT] = _with_session(spark, base_dir, tables).withColumn("COD_FEEDBACK", no_code)
    return tables


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the declared required columns of the seven inputs."""
    return quality.check_not_null(read_tables(spark, base_dir, schemas.INPUT_TABLES))


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated or partly null primary-key values of the seven inputs."""
    return quality.check_primary_keys(read_tables(spark, base_dir, schemas.INPUT_TABLES))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated natural-key values, the fact included."""
    return quality.check_unique(_inputs_and_fact(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child values with no parent row for the six declared references."""
    return quality.check_foreign_keys(_inputs_and_fact(spark, base_dir))


def check_predicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows checked and failing for the six declared row checks."""
    return quality.check_predicates(_inputs_and_fact(spark, base_dir))


def check_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values that do not fit their declared length or precision."""
    grade_columns = {
        schemas.ONLINE_SHEET: list(rules.ONLINE_ACTIVITY_MAP),
        schemas.ONSITE_SHEET: list(rules.ONSITE_ACTIVITY_MAP),
    }
    return quality.check_types(read_tables(spark, base_dir, schemas.INPUT_TABLES), grade_columns)


# ---------------------------------------------------------------- attendance


def _conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return att.conform_attendance(_t(spark, base_dir, schemas.ATTENDANCE))


def _presence(spark: SparkSession, base_dir: str) -> DataFrame:
    return att.current_presence(_t(spark, base_dir, schemas.ATTENDANCE))


def _per_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return att.session_attendance(_presence(spark, base_dir))


def _student_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, (schemas.ATTENDANCE, schemas.STUDENTS))
    return att.student_attendance(att.current_presence(t[schemas.ATTENDANCE]), t[schemas.STUDENTS])


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = read_tables(spark, base_dir, (*_SESSION_TABLES, schemas.STUDENTS, schemas.ATTENDANCE))
    means = att.student_mean_grade(_with_session(spark, base_dir, tables))
    presence = att.current_presence(tables[schemas.ATTENDANCE])
    rates = att.student_attendance(presence, tables[schemas.STUDENTS])
    return att.attendance_vs_grade(rates, means)


def attendance_log_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current attendance mark per session and student."""
    return _conformed(spark, base_dir)


def session_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendees, logged students and participation rate per session."""
    return _per_session(spark, base_dir)


def student_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance rate, modality and risk class per enrolment key."""
    return _student_rates(spark, base_dir)


def classify_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct student attendance rate with its risk class."""
    return att.classify_risk(att.attendance_rates(_presence(spark, base_dir)))


def students_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students with a critical or moderate risk class."""
    return att.students_at_risk(_student_rates(spark, base_dir))


def student_mean_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of grades and mean grade per enrolment key of the fact."""
    return att.student_mean_grade(_with_session(spark, base_dir))


def attendance_vs_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modality, attendance rate and mean grade per student."""
    return _pairs(spark, base_dir)


def session_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored session counts against counts from the conformed log."""
    t = read_tables(spark, base_dir, (schemas.SESSIONS, schemas.ATTENDANCE))
    per_session = att.session_attendance(att.current_presence(t[schemas.ATTENDANCE]))
    return att.session_count_reconciliation(t[schemas.SESSIONS], per_session)


def top_bottom_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 sessions with the highest and the 15 with the lowest participation."""
    return reports.top_bottom_sessions(_per_session(spark, base_dir))


def order_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions of every eligible session by participation, both directions."""
    return reports.order_rankings(_per_session(spark, base_dir))


def attendance_by_modality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students and mean attendance rate per modality."""
    return reports.attendance_by_modality(_student_rates(spark, base_dir))


def attendance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students per modality in twenty attendance-rate bins."""
    return reports.attendance_histogram(_student_rates(spark, base_dir))


def risk_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students per risk class and modality."""
    return reports.risk_crosstab(_student_rates(spark, base_dir))


def order_risk_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk crosstab in the fixed class order."""
    return reports.order_risk_classes(reports.risk_crosstab(_student_rates(spark, base_dir)))


def risk_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students per risk class, grand total and shares."""
    return reports.risk_totals(order_risk_classes(spark, base_dir))


def risk_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and modality: count and stacked segment bounds."""
    return reports.risk_running_counts(order_risk_classes(spark, base_dir))


def correlation_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of attendance and mean grade over all students."""
    return reports.correlation_global(_pairs(spark, base_dir))


def correlation_by_modality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of attendance and mean grade per modality."""
    return reports.correlation_by_modality(_pairs(spark, base_dir))


def linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of mean grade on attendance per modality."""
    return reports.linear_fit(_pairs(spark, base_dir))


def trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each modality's fitted line at 100 even attendance rates."""
    return reports.trend_line(reports.linear_fit(_pairs(spark, base_dir)))


def student_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's sessions with attendance and risk to date, and the grades earned there."""
    t = read_tables(spark, base_dir, (*_FACT_TABLES, schemas.ATTENDANCE))
    grades = enrich.session_fallback(_fact(spark, base_dir, t))
    return att.student_history(att.conform_attendance(t[schemas.ATTENDANCE]), grades)


def attendance_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students, mean attendance rate and risk mix per class group and modality."""
    t = read_tables(spark, base_dir, (schemas.ATTENDANCE, schemas.STUDENTS))
    return att.attendance_by_group(t[schemas.ATTENDANCE], t[schemas.STUDENTS])


def overlapping_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students marked present in two sessions at the same time."""
    t = read_tables(spark, base_dir, (schemas.ATTENDANCE, schemas.SESSIONS))
    return registry.overlapping_attendance(att.current_presence(t[schemas.ATTENDANCE]), t[schemas.SESSIONS])


def final_grade_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each enrolment's final grade, forecast from its first grading period and early attendance."""
    t = read_tables(spark, base_dir, (*_SESSION_TABLES, schemas.ATTENDANCE))
    return forecast.final_grade_forecast(
        _audit_trail(t).select(*forecast.ENROLMENT, "NOTA_FINAL"),
        forecast.early_grades(_with_activity(spark, base_dir, t), t[schemas.ACTIVITIES]),
        forecast.early_attendance(att.current_presence(t[schemas.ATTENDANCE]), t[schemas.SESSIONS]),
    )
