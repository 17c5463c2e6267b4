"""The checks of the declared constraints on a few hand-worked rows."""

import pytest

from academetrics import schemas
from academetrics.operators import quality

_TYPES = {"peso": "double", "coef_impacto": "double", "sesion": "int", "asistentes": "int", "inscritos": "int", "id": "long", "asistencia_bool": "boolean", "NOTA_CUANTITATIVA": "double"}
# Made-up rows, one tuple of column values each; columns that are not named are null.
_ROWS = {
    schemas.STUDENTS: [
        dict(clave_unica="A_1", id_estudiante="A", nombre="Ana", materia="AM", modalidad="V", grupo="1"),
        dict(clave_unica="A_1", id_estudiante="A", nombre=None, materia="AM", modalidad="X", grupo="1"),
    ],
    schemas.SESSIONS: [
        dict(uid_sesion="S1", materia="AM", grupo="1", uid_grupo="AM_1", sesion=1, asistentes=3, inscritos=2),
        dict(uid_sesion="S2", materia="AM", grupo="1", uid_grupo="AM_1", sesion=1, asistentes=3, inscritos=None),
        dict(uid_sesion=None, materia="AM", grupo="1", uid_grupo="AM_1", sesion=None, asistentes=1, inscritos=1),
    ],
    schemas.ACTIVITIES: [dict(uid_actividad="ACT1", materia="AM", modalidad="V", actividad="QUIZ1", hito="HITO_1", corte="C1", peso=1.25, num_sesion="1")],
    schemas.DICTIONARY: [dict(cod_feedback="X", concepto="c", tipo_error="t", coef_impacto=0.5, materia="AM", mensaje="m")],
    schemas.ONLINE_SHEET: [dict(uid_grupo="AM_1", id_estudiante=None), dict(uid_grupo="AM_1", id_estudiante="A")],
    schemas.ONSITE_SHEET: [dict(uid_grupo="AM_2", id_estudiante="B")] * 3,
    schemas.ATTENDANCE: [
        dict(id=1, fecha="f", uid_sesion="S1", clave_unica_estudiante="A_1", uid_grupo="AM_1", asistencia_bool=True),
        dict(id=1, fecha="f", uid_sesion="S9", clave_unica_estudiante="B_1", uid_grupo="AM_1", asistencia_bool=True),
        dict(id=2, fecha="f", uid_sesion="S9", clave_unica_estudiante=None, uid_grupo="AM_1", asistencia_bool=None),
    ],
    schemas.FACT: [
        dict(UID_SESION="S1", CLAVE_UNICA_ESTUDIANTE="A_1", UID_ACTIVIDAD="ACT1", NOTA_CUANTITATIVA=5.5, COD_FEEDBACK=None),
        dict(UID_SESION="S1", CLAVE_UNICA_ESTUDIANTE="A_1", UID_ACTIVIDAD="ACT1", NOTA_CUANTITATIVA=None, COD_FEEDBACK="Z"),
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    found = {}
    for name, rows in _ROWS.items():
        columns = list(rows[0])
        schema = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in columns)
        found[name] = spark.createDataFrame([tuple(row[c] for c in columns) for row in rows], schema)
    return found


def _found(df, *columns):
    return sorted(tuple(str(row[c]) for c in columns) for row in df.collect())


def test_required_columns(tables):
    inputs = {name: tables[name] for name in schemas.INPUT_TABLES}
    found = quality.check_not_null(inputs)
    nulls = found.columns[-1]
    assert _found(found.where(f"{nulls} > 0"), "TABLA", "COLUMNA", nulls) == [
        ("attendance_log", "asistencia_bool", "1"), ("attendance_log", "clave_unica_estudiante", "1"), ("grade_sheet_online", "id_estudiante", "1"),
        ("session_registry", "sesion", "1"), ("session_registry", "uid_sesion", "1"), ("student_registry", "nombre", "1"),
    ]


def test_primary_keys(tables):
    found = quality.check_primary_keys({name: tables[name] for name in schemas.INPUT_TABLES})
    assert _found(found, "TABLA", "K1", "K2", "FILAS") == [
        ("attendance_log", "1", "None", "2"), ("grade_sheet_online", "AM_1", "None", "1"), ("grade_sheet_onsite", "AM_2", "B", "3"),
        ("session_registry", "None", "None", "1"), ("student_registry", "A_1", "None", "2"),
    ]


def test_natural_keys(tables):
    assert _found(quality.check_unique(tables), "TABLA", "K1", "K2", "K3", "FILAS") == [
        ("fact", "S1", "A_1", "ACT1", "2"), ("session_registry", "AM_1", "1", "None", "2"),
    ]


def test_references(tables):
    assert _found(quality.check_foreign_keys(tables), "RELACION", "VALOR", "FILAS") == [
        ("attendance_log.clave_unica_estudiante>student_registry.clave_unica", "B_1", "1"),
        ("attendance_log.uid_sesion>session_registry.uid_sesion", "S9", "2"),
        ("fact.COD_FEEDBACK>feedback_dictionary.cod_feedback", "Z", "1"),
    ]


def test_row_checks(tables):
    assert _found(quality.check_predicates(tables), "REGLA", "FILAS", "VIOLACIONES") == [
        ("actividad_modalidad", "1", "0"), ("actividad_peso", "1", "1"), ("diccionario_coef", "1", "0"), ("estudiante_modalidad", "2", "1"),
        ("fact_nota", "2", "1"), ("sesion_conteo", "3", "1"),
    ]


def test_text_limits(tables):
    found = quality.check_types({name: tables[name] for name in schemas.INPUT_TABLES}, {})
    assert _found(found.where("VIOLACIONES > 0"), "TABLA", "COLUMNA", "VIOLACIONES") == [("activity_catalog", "hito", "1")]
