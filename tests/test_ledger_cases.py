"""The feedback ledger on small hand-built sheets, including untidy rows."""

from decimal import Decimal

from academetrics.plans import ledger
from tests.helpers import assert_same_rows

GRADE = "double"


def _frames(spark):
    # Online sheet with untidy headers, a float-like id, a padded id, a
    # missing id and a missing grade; CORTE_1 is a period total to ignore.
    online = spark.createDataFrame(
        [
            ("AM_101", "1001.0", 1.0, 3.5, 2.0),
            ("AM_101", " 1002 ", 4.5, None, 4.0),
            ("AM_101", None, 5.0, 5.0, 5.0),
        ],
        f"`uid_grupo ` string, ` Id_Estudiante` string, quiz_1 {GRADE}, "
        f"`Autoevaluación` {GRADE}, CORTE_1 {GRADE}",
    )
    onsite = spark.createDataFrame(
        [("IO_ADMIN_301", "2001", 2.0, 5.0), ("IO_ADMIN_302", "2002", 3.33, 5.5)],
        f"UID_GRUPO string, ID_ESTUDIANTE string, QUIZ_1 {GRADE}, ACA_FINAL {GRADE}",
    )
    activities = spark.createDataFrame(
        [
            ("AM_Q1", "AM", "V", "QUIZ1", Decimal("0.100"), "2"),
            ("AM_AUTO", "AM", "V", "AUTO", Decimal("0.020"), "11"),
            ("IO_Q1", "IO_ADMIN", "P", "QUIZ1", Decimal("0.125"), "2"),
            ("IO_FIN", "IO_ADMIN", "P", "FINAL", Decimal("0.300"), "10"),
        ],
        "uid_actividad string, materia string, modalidad string, actividad string, "
        "peso decimal(4,3), num_sesion string",
    )
    # Session numbers stored as text, one as "11.0"; group 302 has no session 2.
    sessions = spark.createDataFrame(
        [
            ("S1", "AM_101", "2"),
            ("S2", "AM_101", "11.0"),
            ("S3", "IO_ADMIN_301", "2"),
            ("S4", "IO_ADMIN_301", "10"),
            ("S5", "IO_ADMIN_302", "10"),
        ],
        "uid_sesion string, uid_grupo string, sesion string",
    )
    # IO_Z comes before IO_A in the file; 0.30 belongs to no band.
    dictionary = spark.createDataFrame(
        [
            ("AM_X", "AM", Decimal("0.20"), 1),
            ("AM_T", "AM", Decimal("0.80"), 2),
            ("IO_Z", "IO_ADMIN", Decimal("0.70"), 3),
            ("IO_A", "IO_ADMIN", Decimal("0.60"), 4),
            ("IO_E", "IO_ADMIN", Decimal("0.20"), 5),
            ("IO_N", "IO_ADMIN", Decimal("0.30"), 6),
        ],
        "cod_feedback string, materia string, coef_impacto decimal(3,2), fila_origen int",
    )
    return online, onsite, activities, sessions, dictionary


EXPECTED = [
    ("S1", "1001_101", "AM_Q1", 1.0, 0.1, None, "GEN_NULO|GEN_PLAG"),
    ("S1", "1002_101", "AM_Q1", 4.5, 0.45, None, "AM_T|GEN_TARD"),
    ("S2", "1001_101", "AM_AUTO", 3.5, 0.07, None, "SIN_CODIGO_DISPONIBLE"),
    ("S2", "1002_101", "AM_AUTO", None, None, None, None),
    ("S3", "2001_301", "IO_Q1", 2.0, 0.25, None, "IO_E"),
    (None, "2002_302", "IO_Q1", 3.33, 0.4162, None, "IO_Z|IO_A"),
    ("S4", "2001_301", "IO_FIN", 5.0, 1.5, None, "GEN_OK"),
    ("S5", "2002_302", "IO_FIN", 5.5, 1.65, None, None),
]


def test_golden_fact(spark):
    fact = ledger.feedback_fact(*_frames(spark))
    assert fact.columns == [
        "UID_SESION",
        "CLAVE_UNICA_ESTUDIANTE",
        "UID_ACTIVIDAD",
        "NOTA_CUANTITATIVA",
        "IMPACTO_REAL",
        "COD_FEEDBACK",
        "COD_FEEDBACK_ESTIMADO",
    ]
    assert_same_rows(fact.collect(), EXPECTED, "golden fact")


def test_golden_summary(spark):
    row = ledger.run_summary(ledger.feedback_fact(*_frames(spark))).first()
    assert (row["FILAS"], row["GEN_OK"], row["PORCENTAJE_GEN_OK"]) == (8, 1, 12.5)


def test_padded_session_number_misses_and_duplicate_session_doubles(spark):
    online, onsite, activities, sessions, dictionary = _frames(spark)
    padded = activities.replace("2", "02", subset=["num_sesion"])
    fact = ledger.feedback_fact(online, onsite, padded, sessions, dictionary)
    assert fact.filter("UID_ACTIVIDAD IN ('AM_Q1', 'IO_Q1') AND UID_SESION IS NOT NULL").count() == 0
    twice = sessions.unionByName(
        spark.createDataFrame([("S1b", "AM_101", "2")], "uid_sesion string, uid_grupo string, sesion string")
    )
    fact = ledger.feedback_fact(online, onsite, activities, twice, dictionary)
    assert fact.filter("UID_ACTIVIDAD = 'AM_Q1'").count() == 4


def test_subject_missing_from_dictionary_gets_null_even_for_top_grade(spark):
    online, onsite, activities, sessions, dictionary = _frames(spark)
    only_am = dictionary.filter("materia = 'AM'")
    fact = ledger.feedback_fact(online, onsite, activities, sessions, only_am)
    row = fact.filter("UID_ACTIVIDAD = 'IO_FIN' AND NOTA_CUANTITATIVA = 5.0").first()
    assert row["COD_FEEDBACK_ESTIMADO"] is None


def test_repeated_sheet_rows_repeat_fact_rows(spark):
    online, onsite, activities, sessions, dictionary = _frames(spark)
    fact = ledger.feedback_fact(online.unionByName(online), onsite, activities, sessions, dictionary)
    assert fact.count() == 12
