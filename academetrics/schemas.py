"""Declared model of the seven input tables and the feedback fact.

These declarations drive the constraint checks: required columns, primary
and natural keys, references between tables, row predicates and text or
decimal limits.  Table names are those of the stored tables; column names
are given in lower case and matched regardless of case.
"""

from __future__ import annotations

STUDENTS = "student_registry"
SESSIONS = "session_registry"
ACTIVITIES = "activity_catalog"
DICTIONARY = "feedback_dictionary"
ONLINE_SHEET = "grade_sheet_online"
ONSITE_SHEET = "grade_sheet_onsite"
ATTENDANCE = "attendance_log"
DECISIONS = "feedback_decisions"
FACT = "fact"

INPUT_TABLES: tuple[str, ...] = (
    STUDENTS,
    SESSIONS,
    ACTIVITIES,
    DICTIONARY,
    ONLINE_SHEET,
    ONSITE_SHEET,
    ATTENDANCE,
)

# Columns declared NOT NULL, per table, in declaration order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    STUDENTS: ("clave_unica", "id_estudiante", "nombre", "materia", "modalidad", "grupo"),
    SESSIONS: ("uid_sesion", "materia", "grupo", "uid_grupo", "sesion"),
    ACTIVITIES: (
        "uid_actividad", "materia", "modalidad", "actividad",
        "hito", "corte", "peso", "num_sesion",
    ),
    DICTIONARY: ("cod_feedback", "concepto", "tipo_error", "coef_impacto", "materia", "mensaje"),
    ONLINE_SHEET: ("uid_grupo", "id_estudiante"),
    ONSITE_SHEET: ("uid_grupo", "id_estudiante"),
    ATTENDANCE: (
        "id", "fecha", "uid_sesion", "clave_unica_estudiante", "uid_grupo", "asistencia_bool",
    ),
}

# Primary keys.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    STUDENTS: ("clave_unica",),
    SESSIONS: ("uid_sesion",),
    ACTIVITIES: ("uid_actividad",),
    DICTIONARY: ("cod_feedback",),
    ONLINE_SHEET: ("uid_grupo", "id_estudiante"),
    ONSITE_SHEET: ("uid_grupo", "id_estudiante"),
    ATTENDANCE: ("id",),
}

# Declared unique (natural) keys; rows with a null part are exempt.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    ACTIVITIES: ("materia", "modalidad", "actividad"),
    SESSIONS: ("uid_grupo", "sesion"),
    ATTENDANCE: ("uid_sesion", "clave_unica_estudiante"),
    FACT: ("UID_SESION", "CLAVE_UNICA_ESTUDIANTE", "UID_ACTIVIDAD"),
}

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    (ATTENDANCE, "uid_sesion", SESSIONS, "uid_sesion"),
    (ATTENDANCE, "clave_unica_estudiante", STUDENTS, "clave_unica"),
    (FACT, "UID_SESION", SESSIONS, "uid_sesion"),
    (FACT, "CLAVE_UNICA_ESTUDIANTE", STUDENTS, "clave_unica"),
    (FACT, "UID_ACTIVIDAD", ACTIVITIES, "uid_actividad"),
    (FACT, "COD_FEEDBACK", DICTIONARY, "cod_feedback"),
)

# Declared maximum text lengths, in characters.
TEXT_LIMITS: dict[str, int] = {
    "uid_sesion": 30,
    "clave_unica": 30,
    "clave_unica_estudiante": 30,
    "uid_actividad": 30,
    "actividad": 30,
    "grupo_proyecto": 30,
    "origen_dato": 30,
    "uid_grupo": 20,
    "id_estudiante": 20,
    "materia": 20,
    "cod_feedback": 20,
    "tipo_error": 20,
    "nombre": 150,
    "email": 150,
    "concepto": 50,
    "grupo": 10,
    "hito": 5,
    "corte": 5,
    "num_sesion": 5,
    "modalidad": 1,
}

# Grade cells are declared decimal(3,2).
GRADE_PRECISION = (3, 2)

_GRADE = "decimal(3,2)"
_SHEET_TEXT = (
    ("uid_grupo", "string"),
    ("id_estudiante", "string"),
    ("nombre", "string"),
    ("grupo_proyecto", "string"),
)

# Declared columns and Spark SQL types of the eight tables, in order.
DECLARED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    STUDENTS: (
        ("clave_unica", "string"),
        ("id_estudiante", "string"),
        ("nombre", "string"),
        ("email", "string"),
        ("materia", "string"),
        ("modalidad", "string"),
        ("grupo", "string"),
        ("grupo_proyecto", "string"),
    ),
    SESSIONS: (
        ("uid_sesion", "string"),
        ("timestamp_inicio", "timestamp_ntz"),
        ("timestamp_fin", "timestamp_ntz"),
        ("materia", "string"),
        ("grupo", "string"),
        ("uid_grupo", "string"),
        ("sesion", "int"),
        ("asistentes", "int"),
        ("inscritos", "int"),
        ("latencia_min", "decimal(6,2)"),
        ("ice_indice", "decimal(6,4)"),
        ("bit_drm", "boolean"),
    ),
    ACTIVITIES: (
        ("uid_actividad", "string"),
        ("materia", "string"),
        ("modalidad", "string"),
        ("actividad", "string"),
        ("hito", "string"),
        ("corte", "string"),
        ("peso", "decimal(4,3)"),
        ("num_sesion", "string"),
    ),
    DICTIONARY: (
        ("cod_feedback", "string"),
        ("concepto", "string"),
        ("tipo_error", "string"),
        ("coef_impacto", "decimal(3,2)"),
        ("materia", "string"),
        ("mensaje", "string"),
    ),
    ONLINE_SHEET: _SHEET_TEXT
    + tuple(
        (c, _GRADE)
        for c in (
            "quiz_1", "parcial_1", "corte_1", "parcial_2", "quiz_2", "corte_2", "quiz_3",
            "autoevaluacion", "coevaluacion", "aca_final", "nota_final",
        )
    ),
    ONSITE_SHEET: _SHEET_TEXT
    + tuple(
        (c, _GRADE)
        for c in (
            "quiz_1", "idea", "parcial_1", "corte_1", "debate", "proy_des", "pitch", "corte_2",
            "quiz_2", "autoevaluacion", "coevaluacion", "aca_final", "nota_final",
        )
    ),
    ATTENDANCE: (
        ("id", "bigint"),
        ("fecha", "date"),
        ("uid_sesion", "string"),
        ("clave_unica_estudiante", "string"),
        ("nombre", "string"),
        ("uid_grupo", "string"),
        ("asistencia_bool", "boolean"),
        ("origen_dato", "string"),
    ),
    FACT: (
        ("ID", "bigint"),
        ("UID_SESION", "string"),
        ("CLAVE_UNICA_ESTUDIANTE", "string"),
        ("UID_ACTIVIDAD", "string"),
        ("NOTA_CUANTITATIVA", "decimal(3,2)"),
        ("IMPACTO_REAL", "decimal(6,4)"),
        ("COD_FEEDBACK", "string"),
        ("COD_FEEDBACK_ESTIMADO", "string"),
    ),
}
