"""Independent SQL statements of what the jobs return, for DuckDB.

Each constant is one SELECT over the stored tables registered as views under
their table names.  They restate the rules of the jobs in plain SQL so the
test suite can compare the Spark results with a second, unrelated engine.
Shared steps are common table expressions composed below.
"""

from __future__ import annotations

from academetrics import schemas

# Unicode White_Space characters as a DuckDB string expression.
_WS = "||".join(
    f"chr({c})"
    for c in (
        9, 10, 11, 12, 13, 32, 133, 160, 5760,
        8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
        8232, 8233, 8239, 8287, 12288,
    )
)


def _clean_id(col: str) -> str:
    trimmed = f"trim({col}, {_WS})"
    return (
        f"CASE WHEN ends_with({trimmed}, '.0') "
        f"THEN left({trimmed}, length({trimmed}) - 2) ELSE {trimmed} END"
    )


def _group_number(col: str) -> str:
    return f"CASE WHEN contains({col}, '_') THEN string_split({col}, '_')[-1] END"


def _subject(col: str) -> str:
    return (
        f"CASE WHEN contains({col}, '_') "
        f"THEN left({col}, length({col}) - length(string_split({col}, '_')[-1]) - 1) "
        f"ELSE {col} END"
    )


def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


_ONLINE_COLS = (
    "quiz_1", "parcial_1", "parcial_2", "quiz_2", "quiz_3",
    "autoevaluacion", "coevaluacion", "aca_final",
)
_ONSITE_COLS = (
    "quiz_1", "idea", "parcial_1", "debate", "proy_des", "pitch", "quiz_2",
    "autoevaluacion", "coevaluacion", "aca_final",
)
_ONLINE_MAP = (
    "CASE COL_ORIGEN WHEN 'QUIZ_1' THEN 'QUIZ1' WHEN 'PARCIAL_1' THEN 'PARCIAL1' "
    "WHEN 'PARCIAL_2' THEN 'PARCIAL2' WHEN 'QUIZ_2' THEN 'QUIZ2' WHEN 'QUIZ_3' THEN 'QUIZ3' "
    "WHEN 'AUTOEVALUACION' THEN 'AUTO' WHEN 'COEVALUACION' THEN 'COE' "
    "WHEN 'ACA_FINAL' THEN 'PROY_FINAL' END"
)
_ONSITE_MAP = (
    "CASE COL_ORIGEN WHEN 'QUIZ_1' THEN 'QUIZ1' WHEN 'IDEA' THEN 'IDEA' "
    "WHEN 'PARCIAL_1' THEN 'PARCIAL1' WHEN 'DEBATE' THEN 'DEBATE' WHEN 'PROY_DES' THEN 'PROY_DES' "
    "WHEN 'PITCH' THEN 'PITCH' WHEN 'QUIZ_2' THEN 'QUIZ2' WHEN 'AUTOEVALUACION' THEN 'AUTO' "
    "WHEN 'COEVALUACION' THEN 'COE' WHEN 'ACA_FINAL' THEN 'FINAL' END"
)


def _unpivot(table: str, cols: tuple[str, ...]) -> str:
    select = ", ".join(f"{_nan_null(c)} AS {c}" for c in cols)
    return (
        f"SELECT UID_GRUPO, CLAVE_UNICA_ESTUDIANTE, MATERIA, upper(COL_ORIGEN) AS COL_ORIGEN, "
        f"NOTA_CUANTITATIVA FROM (SELECT uid_grupo AS UID_GRUPO, "
        f"{_clean_id('id_estudiante')} || '_' || {_group_number('uid_grupo')} "
        f"AS CLAVE_UNICA_ESTUDIANTE, {_subject('uid_grupo')} AS MATERIA, {select} "
        f"FROM {table} WHERE id_estudiante IS NOT NULL) "
        f"UNPIVOT INCLUDE NULLS (NOTA_CUANTITATIVA FOR COL_ORIGEN IN ({', '.join(cols)}))"
    )


_BAND = (
    "CASE WHEN NOTA_CUANTITATIVA <= 1.0 THEN 'NULO_PLAG' "
    "WHEN NOTA_CUANTITATIVA <= 2.0 THEN 'DEFICIENTE' "
    "WHEN NOTA_CUANTITATIVA <= 3.0 THEN 'INSUFICIENTE' "
    "WHEN NOTA_CUANTITATIVA <= 4.0 THEN 'ACEPTABLE' "
    "WHEN NOTA_CUANTITATIVA <= 4.5 THEN 'SOBRESALIENTE' "
    "WHEN NOTA_CUANTITATIVA <= 5.0 THEN 'EXCELENTE' END"
)

# Long grade rows of both sheets, one row per mapped cell.
LONG_GRADES_CTE = f"""
onsite_cells AS ({_unpivot('grade_sheet_onsite', _ONSITE_COLS)}),
online_cells AS ({_unpivot('grade_sheet_online', _ONLINE_COLS)}),
long_rows AS (
  SELECT 'V' AS MODALIDAD, UID_GRUPO, CLAVE_UNICA_ESTUDIANTE, MATERIA,
         {_ONLINE_MAP} AS ACTIVIDAD, NOTA_CUANTITATIVA FROM online_cells
  UNION ALL
  SELECT 'P' AS MODALIDAD, UID_GRUPO, CLAVE_UNICA_ESTUDIANTE, MATERIA,
         {_ONSITE_MAP} AS ACTIVIDAD, NOTA_CUANTITATIVA FROM onsite_cells
)"""

# Candidate codes per subject and band.
CANDIDATES_CTE = """
cand_wide AS (
  SELECT materia AS MATERIA,
    coalesce(nullif(string_agg(cod_feedback, '|' ORDER BY fila_origen)
      FILTER (WHERE coef_impacto = 0.20), ''), 'SIN_CODIGO_DISPONIBLE') AS DEFICIENTE,
    coalesce(nullif(string_agg(cod_feedback, '|' ORDER BY fila_origen)
      FILTER (WHERE coef_impacto BETWEEN 0.40 AND 0.50), ''), 'SIN_CODIGO_DISPONIBLE') AS INSUFICIENTE,
    coalesce(nullif(string_agg(cod_feedback, '|' ORDER BY fila_origen)
      FILTER (WHERE coef_impacto BETWEEN 0.60 AND 0.70), ''), 'SIN_CODIGO_DISPONIBLE') AS ACEPTABLE,
    coalesce(string_agg(cod_feedback, '|' ORDER BY fila_origen)
      FILTER (WHERE coef_impacto = 0.80) || '|GEN_TARD', 'GEN_TARD') AS SOBRESALIENTE
  FROM feedback_dictionary WHERE materia IS NOT NULL GROUP BY materia
),
candidates AS (
  SELECT MATERIA, 'NULO_PLAG' AS TRAMO, 'GEN_NULO|GEN_PLAG' AS COD_FEEDBACK_ESTIMADO FROM cand_wide
  UNION ALL SELECT MATERIA, 'DEFICIENTE', DEFICIENTE FROM cand_wide
  UNION ALL SELECT MATERIA, 'INSUFICIENTE', INSUFICIENTE FROM cand_wide
  UNION ALL SELECT MATERIA, 'ACEPTABLE', ACEPTABLE FROM cand_wide
  UNION ALL SELECT MATERIA, 'SOBRESALIENTE', SOBRESALIENTE FROM cand_wide
  UNION ALL SELECT MATERIA, 'EXCELENTE', 'GEN_OK' FROM cand_wide
)"""

# Long rows with activity, session, impact, band and estimate.
ENRICHED_CTE = f"""{LONG_GRADES_CTE},
{CANDIDATES_CTE.strip()},
with_activity AS (
  SELECT l.*, a.uid_actividad AS UID_ACTIVIDAD, CAST(a.peso AS DOUBLE) AS PESO,
         a.num_sesion AS NUM_SESION
  FROM long_rows l LEFT JOIN activity_catalog a
    ON l.MATERIA = a.materia AND l.MODALIDAD = a.modalidad AND l.ACTIVIDAD = a.actividad
),
session_keys AS (
  SELECT uid_grupo AS UID_GRUPO,
         CAST(CAST(trunc(CAST(sesion AS DOUBLE)) AS BIGINT) AS VARCHAR) AS SESION,
         uid_sesion AS UID_SESION
  FROM session_registry
),
with_session AS (
  SELECT w.*, s.UID_SESION FROM with_activity w LEFT JOIN session_keys s
    ON w.UID_GRUPO = s.UID_GRUPO AND w.NUM_SESION = s.SESION
),
banded AS (
  SELECT *, round_even(NOTA_CUANTITATIVA * PESO * 10000, 0) / 10000 AS IMPACTO_REAL,
         {_BAND} AS TRAMO
  FROM with_session
),
enriched AS (
  SELECT b.*, c.COD_FEEDBACK_ESTIMADO FROM banded b
  LEFT JOIN candidates c ON b.MATERIA = c.MATERIA AND b.TRAMO = c.TRAMO
),
fact AS (
  SELECT UID_SESION, CLAVE_UNICA_ESTUDIANTE, UID_ACTIVIDAD, NOTA_CUANTITATIVA, IMPACTO_REAL,
         CAST(NULL AS VARCHAR) AS COD_FEEDBACK, COD_FEEDBACK_ESTIMADO
  FROM enriched
)"""

FEEDBACK_FACT_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM fact"
PROJECT_FACT_SQL = FEEDBACK_FACT_SQL

NORMALIZE_HEADERS_SQL = """
SELECT table_name AS TABLA, column_name AS COLUMNA_ORIGEN,
       translate(upper(trim(column_name)), 'ÁÉÍÓÚÑ', 'AEIOUN') AS COLUMNA
FROM information_schema.columns
WHERE table_name IN ('grade_sheet_online', 'grade_sheet_onsite')
"""

DROP_MISSING_IDS_SQL = """
SELECT 'V' AS MODALIDAD, uid_grupo AS UID_GRUPO, id_estudiante AS ID_ESTUDIANTE
FROM grade_sheet_online WHERE id_estudiante IS NOT NULL
UNION ALL
SELECT 'P', uid_grupo, id_estudiante FROM grade_sheet_onsite WHERE id_estudiante IS NOT NULL
"""

CLEAN_IDS_SQL = f"""
SELECT ID_ORIGEN, {_clean_id('ID_ORIGEN')} AS ID_LIMPIO FROM (
  SELECT id_estudiante AS ID_ORIGEN FROM grade_sheet_online WHERE id_estudiante IS NOT NULL
  UNION
  SELECT id_estudiante FROM grade_sheet_onsite WHERE id_estudiante IS NOT NULL
)
"""

_ONSITE_ALL = (
    "quiz_1", "idea", "parcial_1", "corte_1", "debate", "proy_des", "pitch", "corte_2",
    "quiz_2", "autoevaluacion", "coevaluacion", "aca_final", "nota_final",
)

LOAD_GRADE_MATRIX_SQL = f"""
SELECT uid_grupo AS UID_GRUPO, {_clean_id('id_estudiante')} AS ID_ESTUDIANTE,
       nombre AS NOMBRE, grupo_proyecto AS GRUPO_PROYECTO,
       {', '.join(f'{_nan_null(c)} AS {c.upper()}' for c in _ONSITE_ALL)}
FROM grade_sheet_onsite WHERE id_estudiante IS NOT NULL
"""

SPLIT_GROUP_KEY_SQL = f"""
SELECT UID_GRUPO, {_subject('UID_GRUPO')} AS MATERIA, {_group_number('UID_GRUPO')} AS GRUPO_NUM
FROM (SELECT uid_grupo AS UID_GRUPO FROM grade_sheet_online WHERE uid_grupo IS NOT NULL
      UNION SELECT uid_grupo FROM grade_sheet_onsite WHERE uid_grupo IS NOT NULL)
"""

ENROLLMENT_KEY_SQL = f"""
SELECT MODALIDAD, UID_GRUPO, ID_ESTUDIANTE,
       ID_ESTUDIANTE || '_' || {_group_number('UID_GRUPO')} AS CLAVE_UNICA_ESTUDIANTE
FROM (
  SELECT 'V' AS MODALIDAD, uid_grupo AS UID_GRUPO, {_clean_id('id_estudiante')} AS ID_ESTUDIANTE
  FROM grade_sheet_online WHERE id_estudiante IS NOT NULL
  UNION ALL
  SELECT 'P', uid_grupo, {_clean_id('id_estudiante')}
  FROM grade_sheet_onsite WHERE id_estudiante IS NOT NULL
)
"""

NORMALIZE_SESSION_KEY_SQL = """
SELECT uid_grupo AS UID_GRUPO,
       CAST(CAST(trunc(CAST(sesion AS DOUBLE)) AS BIGINT) AS VARCHAR) AS SESION,
       uid_sesion AS UID_SESION
FROM session_registry
"""

UNPIVOT_GRADES_SQL = f"WITH {LONG_GRADES_CTE}\nSELECT * FROM onsite_cells"

RECODE_ACTIVITY_SQL = f"""WITH {LONG_GRADES_CTE}
SELECT * FROM long_rows WHERE MODALIDAD = 'V'"""

UNION_MODALITIES_SQL = f"WITH {LONG_GRADES_CTE}\nSELECT * FROM long_rows"

JOIN_ACTIVITIES_SQL = f"""WITH {ENRICHED_CTE}
SELECT MODALIDAD, UID_GRUPO, CLAVE_UNICA_ESTUDIANTE, MATERIA, ACTIVIDAD, NOTA_CUANTITATIVA,
       UID_ACTIVIDAD, PESO, NUM_SESION
FROM with_activity"""

JOIN_SESSIONS_SQL = f"""WITH {ENRICHED_CTE}
SELECT MODALIDAD, UID_GRUPO, CLAVE_UNICA_ESTUDIANTE, MATERIA, ACTIVIDAD, NOTA_CUANTITATIVA,
       UID_ACTIVIDAD, PESO, NUM_SESION, UID_SESION
FROM with_session"""

WEIGHTED_IMPACT_SQL = f"""WITH {ENRICHED_CTE}
SELECT CLAVE_UNICA_ESTUDIANTE, UID_ACTIVIDAD, NOTA_CUANTITATIVA, PESO,
       round_even(NOTA_CUANTITATIVA * PESO * 10000, 0) / 10000 AS IMPACTO_REAL
FROM with_activity"""

GRADE_BANDS_SQL = f"""WITH {LONG_GRADES_CTE}
SELECT DISTINCT NOTA_CUANTITATIVA, {_BAND} AS TRAMO
FROM long_rows WHERE NOTA_CUANTITATIVA IS NOT NULL"""

FEEDBACK_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE}\nSELECT * FROM candidates"

ESTIMATE_FEEDBACK_SQL = f"""WITH {LONG_GRADES_CTE},
{CANDIDATES_CTE.strip()},
banded AS (SELECT *, {_BAND} AS TRAMO FROM long_rows)
SELECT b.MODALIDAD, b.CLAVE_UNICA_ESTUDIANTE, b.MATERIA, b.ACTIVIDAD, b.NOTA_CUANTITATIVA,
       b.TRAMO, c.COD_FEEDBACK_ESTIMADO
FROM banded b LEFT JOIN candidates c ON b.MATERIA = c.MATERIA AND b.TRAMO = c.TRAMO"""

SESSION_FALLBACK_SQL = f"""WITH {ENRICHED_CTE}
SELECT coalesce(UID_SESION, 'SESION_NO_REGISTRADA') AS UID_SESION, CLAVE_UNICA_ESTUDIANTE,
       UID_ACTIVIDAD, NOTA_CUANTITATIVA, IMPACTO_REAL, COD_FEEDBACK, COD_FEEDBACK_ESTIMADO,
       UID_SESION IS NULL AS SESION_RESPALDO
FROM fact"""

RUN_SUMMARY_SQL = f"""WITH {ENRICHED_CTE}
SELECT count(*) AS FILAS, count_if(COD_FEEDBACK_ESTIMADO = 'GEN_OK') AS GEN_OK,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count_if(COD_FEEDBACK_ESTIMADO = 'GEN_OK') / count(*) END
         AS PORCENTAJE_GEN_OK
FROM fact"""

FILTER_EQUAL_SQL = """
SELECT cod_feedback, materia, coef_impacto, fila_origen FROM feedback_dictionary
WHERE coef_impacto = 0.20
"""

FILTER_BETWEEN_SQL = """
SELECT cod_feedback, materia, coef_impacto, fila_origen FROM feedback_dictionary
WHERE coef_impacto BETWEEN 0.40 AND 0.50
"""

# ---------------------------------------------------------------- quality findings

UNMATCHED_ACTIVITIES_SQL = f"""WITH {ENRICHED_CTE}
SELECT MATERIA, MODALIDAD, ACTIVIDAD, count(*) AS FILAS FROM with_activity
WHERE UID_ACTIVIDAD IS NULL GROUP BY ALL"""

ORPHAN_SESSIONS_SQL = f"""WITH {ENRICHED_CTE}
SELECT UID_GRUPO, NUM_SESION, UID_ACTIVIDAD, count(*) AS FILAS FROM with_session
WHERE UID_ACTIVIDAD IS NOT NULL AND UID_SESION IS NULL GROUP BY ALL"""

UNKNOWN_STUDENTS_SQL = f"""WITH {ENRICHED_CTE}
SELECT CLAVE_UNICA_ESTUDIANTE, count(*) AS FILAS FROM fact
WHERE CLAVE_UNICA_ESTUDIANTE IS NOT NULL
  AND CLAVE_UNICA_ESTUDIANTE NOT IN (SELECT clave_unica FROM student_registry
                                     WHERE clave_unica IS NOT NULL)
GROUP BY ALL"""

GRADES_OUT_OF_RANGE_SQL = f"""WITH {ENRICHED_CTE}
SELECT * FROM fact WHERE NOTA_CUANTITATIVA < 0 OR NOTA_CUANTITATIVA > 5"""

EXACT_DUPLICATES_SQL = f"""WITH {ENRICHED_CTE}
SELECT *, count(*) AS VECES FROM fact GROUP BY ALL HAVING count(*) > 1"""

FEEDBACK_GAPS_SQL = f"""WITH {ENRICHED_CTE}
SELECT MATERIA, TRAMO, count(*) AS FILAS FROM enriched
WHERE COD_FEEDBACK_ESTIMADO = 'SIN_CODIGO_DISPONIBLE' GROUP BY ALL"""

QUALITY_SUMMARY_SQL = f"""WITH {ENRICHED_CTE},
dup AS (SELECT *, count(*) OVER (PARTITION BY UID_SESION, CLAVE_UNICA_ESTUDIANTE, UID_ACTIVIDAD,
          NOTA_CUANTITATIVA, IMPACTO_REAL, COD_FEEDBACK, COD_FEEDBACK_ESTIMADO) AS copies FROM fact),
flags AS (
  SELECT *, (UID_ACTIVIDAD IS NOT NULL AND UID_SESION IS NOT NULL
             AND CLAVE_UNICA_ESTUDIANTE IN (SELECT clave_unica FROM student_registry)
             AND NOTA_CUANTITATIVA IS NOT NULL AND NOTA_CUANTITATIVA BETWEEN 0 AND 5
             AND copies = 1) AS valid
  FROM dup
)
SELECT count(*) AS TOTAL_FILAS, count_if(coalesce(valid, false)) AS FILAS_VALIDAS,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count_if(coalesce(valid, false)) / count(*) END AS PORCENTAJE_VALIDAS,
       count_if(COD_FEEDBACK_ESTIMADO = 'SIN_CODIGO_DISPONIBLE') AS FILAS_SIN_CODIGO
FROM flags"""

GRADE_AUDIT_TRAIL_SQL = f"""WITH {ENRICHED_CTE},
sheet_rows AS (
  SELECT 'V' AS MODALIDAD, uid_grupo AS UID_GRUPO,
         {_clean_id('id_estudiante')} || '_' || {_group_number('uid_grupo')} AS CLAVE_UNICA_ESTUDIANTE,
         {_nan_null('nota_final')} AS NOTA_FINAL
  FROM grade_sheet_online WHERE id_estudiante IS NOT NULL
  UNION ALL
  SELECT 'P', uid_grupo, {_clean_id('id_estudiante')} || '_' || {_group_number('uid_grupo')},
         {_nan_null('nota_final')}
  FROM grade_sheet_onsite WHERE id_estudiante IS NOT NULL
),
per_row AS (
  SELECT MODALIDAD, UID_GRUPO, CLAVE_UNICA_ESTUDIANTE, count(*) AS FILAS_HOJA,
         CASE WHEN count(NOTA_FINAL) = count(*) AND min(NOTA_FINAL) = max(NOTA_FINAL)
              THEN min(NOTA_FINAL) END AS NOTA_FINAL
  FROM sheet_rows WHERE CLAVE_UNICA_ESTUDIANTE IS NOT NULL GROUP BY ALL
),
cells AS (
  SELECT MODALIDAD, UID_GRUPO, CLAVE_UNICA_ESTUDIANTE,
         count(round_even(NOTA_CUANTITATIVA * PESO * 10000, 0)) AS CELDAS,
         sum(round_even(NOTA_CUANTITATIVA * PESO * 10000, 0) / 10000) AS SUMA_IMPACTO
  FROM with_activity WHERE CLAVE_UNICA_ESTUDIANTE IS NOT NULL GROUP BY ALL
)
SELECT r.MODALIDAD, r.UID_GRUPO, r.CLAVE_UNICA_ESTUDIANTE, r.FILAS_HOJA,
       coalesce(c.CELDAS, 0) AS CELDAS, c.SUMA_IMPACTO, r.NOTA_FINAL,
       r.NOTA_FINAL - c.SUMA_IMPACTO AS DIFERENCIA
FROM per_row r LEFT JOIN cells c
  ON r.MODALIDAD = c.MODALIDAD AND r.UID_GRUPO = c.UID_GRUPO
 AND r.CLAVE_UNICA_ESTUDIANTE = c.CLAVE_UNICA_ESTUDIANTE"""

# ---------------------------------------------------------------- attendance

ATTENDANCE_CTE = """
conformed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid_sesion, clave_unica_estudiante
                                 ORDER BY registrado_en DESC, id DESC) AS rn
    FROM attendance_log) WHERE rn = 1
),
per_session AS (
  SELECT uid_sesion AS UID_SESION, count_if(asistencia_bool) AS ASISTENTES, count(*) AS INSCRITOS,
         count_if(asistencia_bool)::DOUBLE / count(*) AS TASA_ASISTENCIA
  FROM conformed GROUP BY uid_sesion
),
modality AS (
  SELECT clave_unica, min(modalidad) AS MODALIDAD FROM student_registry GROUP BY clave_unica
),
student_rates AS (
  SELECT r.CLAVE_UNICA_ESTUDIANTE, m.MODALIDAD, r.TASA_ASISTENCIA,
         CASE WHEN r.TASA_ASISTENCIA < 0.40 THEN 'Crítico'
              WHEN r.TASA_ASISTENCIA < 0.70 THEN 'Moderado'
              WHEN r.TASA_ASISTENCIA IS NOT NULL THEN 'Bajo' END AS RIESGO
  FROM (SELECT clave_unica_estudiante AS CLAVE_UNICA_ESTUDIANTE,
               count_if(asistencia_bool)::DOUBLE / count(*) AS TASA_ASISTENCIA
        FROM conformed GROUP BY clave_unica_estudiante) r
  LEFT JOIN modality m ON r.CLAVE_UNICA_ESTUDIANTE = m.clave_unica
),
known AS (SELECT * FROM student_rates WHERE MODALIDAD IN ('V', 'P')),
modalities AS (SELECT * FROM (VALUES ('V', 0), ('P', 1)) t(MODALIDAD, mrank)),
classes AS (SELECT * FROM (VALUES (1, 'Crítico'), (2, 'Moderado'), (3, 'Bajo')) t(ORDEN, RIESGO)),
crosstab AS (
  SELECT RIESGO, count_if(MODALIDAD = 'V') AS V, count_if(MODALIDAD = 'P') AS P
  FROM known WHERE RIESGO IS NOT NULL GROUP BY RIESGO
),
ordered AS (
  SELECT c.ORDEN, c.RIESGO, coalesce(x.V, 0) AS V, coalesce(x.P, 0) AS P
  FROM classes c LEFT JOIN crosstab x ON c.RIESGO = x.RIESGO
)"""

ATTENDANCE_LOG_CONFORM_SQL = f"WITH {ATTENDANCE_CTE}\nSELECT * FROM conformed"
SESSION_ATTENDANCE_SQL = f"WITH {ATTENDANCE_CTE}\nSELECT * FROM per_session"
STUDENT_ATTENDANCE_SQL = f"WITH {ATTENDANCE_CTE}\nSELECT * FROM student_rates"
CLASSIFY_RISK_SQL = f"WITH {ATTENDANCE_CTE}\nSELECT DISTINCT TASA_ASISTENCIA, RIESGO FROM student_rates"
STUDENTS_AT_RISK_SQL = (
    f"WITH {ATTENDANCE_CTE}\nSELECT * FROM student_rates WHERE RIESGO IN ('Crítico', 'Moderado')"
)

ATTENDANCE_BY_MODALITY_SQL = f"""WITH {ATTENDANCE_CTE}
SELECT m.MODALIDAD, count(k.CLAVE_UNICA_ESTUDIANTE) AS ESTUDIANTES, avg(k.TASA_ASISTENCIA) AS TASA_PROMEDIO
FROM modalities m LEFT JOIN known k ON m.MODALIDAD = k.MODALIDAD GROUP BY m.MODALIDAD"""

ATTENDANCE_HISTOGRAM_SQL = f"""WITH {ATTENDANCE_CTE},
binned AS (
  SELECT MODALIDAD, TASA_ASISTENCIA AS r,
         least(CAST(floor(TASA_ASISTENCIA * 20.0::DOUBLE) AS INTEGER), 19) AS g FROM known
  WHERE TASA_ASISTENCIA BETWEEN 0 AND 1
),
fixed AS (
  SELECT MODALIDAD, CASE WHEN r < g * 0.05::DOUBLE THEN g - 1
                         WHEN g < 19 AND r >= (g + 1) * 0.05::DOUBLE THEN g + 1 ELSE g END AS BIN
  FROM binned
),
grid AS (SELECT MODALIDAD, b AS BIN FROM modalities, range(0, 20) t(b))
SELECT g.MODALIDAD, CAST(g.BIN AS INTEGER) AS BIN, g.BIN * 0.05::DOUBLE AS LIMITE_INFERIOR,
       count(f.BIN) AS ESTUDIANTES
FROM grid g LEFT JOIN fixed f ON g.MODALIDAD = f.MODALIDAD AND g.BIN = f.BIN
GROUP BY ALL"""

RISK_CROSSTAB_SQL = f"WITH {ATTENDANCE_CTE}\nSELECT * FROM crosstab"
ORDER_RISK_CLASSES_SQL = f"WITH {ATTENDANCE_CTE}\nSELECT * FROM ordered"

RISK_TOTALS_SQL = f"""WITH {ATTENDANCE_CTE}
SELECT RIESGO, V + P AS TOTAL, sum(V + P) OVER () AS GRAN_TOTAL,
       CASE WHEN sum(V + P) OVER () = 0 THEN NULL
            ELSE (V + P)::DOUBLE / sum(V + P) OVER () END AS PROPORCION
FROM ordered"""

RISK_RUNNING_COUNTS_SQL = f"""WITH {ATTENDANCE_CTE}
SELECT RIESGO, 'V' AS MODALIDAD, V AS N, 0 AS INICIO, V AS FIN FROM ordered
UNION ALL
SELECT RIESGO, 'P', P, V, V + P FROM ordered"""

SESSION_COUNT_RECONCILIATION_SQL = f"""WITH {ATTENDANCE_CTE}
SELECT s.uid_sesion AS UID_SESION, s.asistentes AS ASISTENTES_REGISTRO,
       s.inscritos AS INSCRITOS_REGISTRO, coalesce(p.ASISTENTES, 0) AS ASISTENTES_LOG,
       coalesce(p.INSCRITOS, 0) AS INSCRITOS_LOG,
       CASE WHEN s.asistentes IS NULL OR s.inscritos IS NULL THEN NULL
            ELSE s.asistentes = coalesce(p.ASISTENTES, 0) AND s.inscritos = coalesce(p.INSCRITOS, 0)
       END AS COINCIDE
FROM session_registry s LEFT JOIN per_session p ON s.uid_sesion = p.UID_SESION"""

TOP_BOTTOM_SESSIONS_SQL = f"""WITH {ATTENDANCE_CTE},
eligible AS (SELECT * FROM per_session WHERE INSCRITOS >= 15),
hi AS (SELECT 'MAYOR_PARTICIPACION' AS RANKING,
              CAST(row_number() OVER (ORDER BY TASA_ASISTENCIA DESC, UID_SESION) AS INTEGER) AS POSICION,
              UID_SESION, TASA_ASISTENCIA, ASISTENTES, INSCRITOS FROM eligible),
lo AS (SELECT 'MENOR_PARTICIPACION' AS RANKING,
              CAST(row_number() OVER (ORDER BY TASA_ASISTENCIA ASC, UID_SESION) AS INTEGER) AS POSICION,
              UID_SESION, TASA_ASISTENCIA, ASISTENTES, INSCRITOS FROM eligible)
SELECT * FROM hi WHERE POSICION <= 15
UNION ALL SELECT * FROM lo WHERE POSICION <= 15"""

ORDER_RANKINGS_SQL = f"""WITH {ATTENDANCE_CTE}
SELECT UID_SESION, TASA_ASISTENCIA,
       row_number() OVER (ORDER BY TASA_ASISTENCIA DESC, UID_SESION) AS POSICION_MAYOR,
       row_number() OVER (ORDER BY TASA_ASISTENCIA ASC, UID_SESION) AS POSICION_MENOR
FROM per_session WHERE INSCRITOS >= 15"""

# Attendance next to mean grades.
PAIRS_CTE = f"""{ENRICHED_CTE},
{ATTENDANCE_CTE.strip()},
mean_grades AS (
  SELECT CLAVE_UNICA_ESTUDIANTE, count(NOTA_CUANTITATIVA) AS NOTAS,
         avg(NOTA_CUANTITATIVA) AS NOTA_PROMEDIO
  FROM fact WHERE CLAVE_UNICA_ESTUDIANTE IS NOT NULL GROUP BY CLAVE_UNICA_ESTUDIANTE
),
pairs AS (
  SELECT s.CLAVE_UNICA_ESTUDIANTE, s.MODALIDAD, s.TASA_ASISTENCIA, g.NOTA_PROMEDIO
  FROM student_rates s JOIN mean_grades g ON s.CLAVE_UNICA_ESTUDIANTE = g.CLAVE_UNICA_ESTUDIANTE
),
complete AS (SELECT * FROM pairs WHERE TASA_ASISTENCIA IS NOT NULL AND NOTA_PROMEDIO IS NOT NULL),
fits AS (
  SELECT MODALIDAD, count(*) AS n,
         CASE WHEN var_samp(TASA_ASISTENCIA) > 0
              THEN covar_samp(TASA_ASISTENCIA, NOTA_PROMEDIO) / var_samp(TASA_ASISTENCIA) END AS slope,
         avg(TASA_ASISTENCIA) AS mx, avg(NOTA_PROMEDIO) AS my,
         CASE WHEN stddev_samp(TASA_ASISTENCIA) * stddev_samp(NOTA_PROMEDIO) > 0
              THEN covar_samp(TASA_ASISTENCIA, NOTA_PROMEDIO)
                   / (stddev_samp(TASA_ASISTENCIA) * stddev_samp(NOTA_PROMEDIO)) END AS r
  FROM complete GROUP BY MODALIDAD
)"""

STUDENT_MEAN_GRADE_SQL = f"WITH {PAIRS_CTE}\nSELECT * FROM mean_grades"
ATTENDANCE_VS_GRADE_SQL = f"WITH {PAIRS_CTE}\nSELECT * FROM pairs"

CORRELATION_GLOBAL_SQL = f"""WITH {PAIRS_CTE}
SELECT count(*) AS N_PARES,
       CASE WHEN stddev_samp(TASA_ASISTENCIA) * stddev_samp(NOTA_PROMEDIO) > 0
            THEN covar_samp(TASA_ASISTENCIA, NOTA_PROMEDIO)
                 / (stddev_samp(TASA_ASISTENCIA) * stddev_samp(NOTA_PROMEDIO)) END AS R
FROM complete"""

CORRELATION_BY_MODALITY_SQL = f"""WITH {PAIRS_CTE}
SELECT m.MODALIDAD, coalesce(f.n, 0) AS N_PARES, f.r AS R
FROM modalities m LEFT JOIN fits f ON m.MODALIDAD = f.MODALIDAD"""

LINEAR_FIT_SQL = f"""WITH {PAIRS_CTE}
SELECT m.MODALIDAD, f.slope AS PENDIENTE, f.my - f.slope * f.mx AS INTERCEPTO
FROM modalities m LEFT JOIN fits f ON m.MODALIDAD = f.MODALIDAD"""

TREND_LINE_SQL = f"""WITH {PAIRS_CTE},
line AS (SELECT m.MODALIDAD, f.slope, f.my - f.slope * f.mx AS intercept
         FROM modalities m LEFT JOIN fits f ON m.MODALIDAD = f.MODALIDAD)
SELECT MODALIDAD, CAST(j AS INTEGER) AS PUNTO, j::DOUBLE / 99.0::DOUBLE AS X,
       slope * (j::DOUBLE / 99.0::DOUBLE) + intercept AS Y
FROM line, range(0, 100) t(j)"""

# ---------------------------------------------------------------- declared constraints


def _k1_text(table: str, col: str) -> str:
    if table == "session_registry" and col == "sesion":
        return "CAST(CAST(trunc(CAST(sesion AS DOUBLE)) AS BIGINT) AS VARCHAR)"
    return f"CAST({col} AS VARCHAR)"


def _check_not_null_sql() -> str:
    parts = []
    for table, cols in schemas.REQUIRED_COLUMNS.items():
        for col in cols:
            parts.append(
                f"SELECT '{table}' AS TABLA, '{col}' AS COLUMNA, count(*) FILTER "
                f"(WHERE {col} IS NULL) AS NULOS FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _check_primary_keys_sql() -> str:
    parts = []
    for table, key in schemas.PRIMARY_KEYS.items():
        k1 = _k1_text(table, key[0])
        k2 = _k1_text(table, key[1]) if len(key) > 1 else "CAST(NULL AS VARCHAR)"
        null_part = f"K1 IS NULL" + (" OR K2 IS NULL" if len(key) > 1 else "")
        parts.append(
            f"SELECT '{table}' AS TABLA, K1, K2, count(*) AS FILAS FROM "
            f"(SELECT {k1} AS K1, {k2} AS K2 FROM {table}) GROUP BY K1, K2 "
            f"HAVING count(*) > 1 OR {null_part}"
        )
    return "\nUNION ALL\n".join(parts)


def _check_unique_sql() -> str:
    parts = []
    for table, key in schemas.NATURAL_KEYS.items():
        source = "fact" if table == "fact" else table
        cols = [_k1_text(table, c) for c in key] + ["CAST(NULL AS VARCHAR)"] * (3 - len(key))
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(
            f"SELECT '{table}' AS TABLA, K1, K2, K3, count(*) AS FILAS FROM "
            f"(SELECT {cols[0]} AS K1, {cols[1]} AS K2, {cols[2]} AS K3 FROM {source} "
            f"WHERE {not_null}) GROUP BY K1, K2, K3 HAVING count(*) > 1"
        )
    return f"WITH {ENRICHED_CTE}\n" + "\nUNION ALL\n".join(parts)


def _check_foreign_keys_sql() -> str:
    parts = []
    for child, ccol, parent, pcol in schemas.FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}.{ccol}>{parent}.{pcol}' AS RELACION, CAST({ccol} AS VARCHAR) AS VALOR, "
            f"count(*) AS FILAS FROM {child} WHERE {ccol} IS NOT NULL AND CAST({ccol} AS VARCHAR) "
            f"NOT IN (SELECT CAST({pcol} AS VARCHAR) FROM {parent} WHERE {pcol} IS NOT NULL) "
            f"GROUP BY ALL"
        )
    return f"WITH {ENRICHED_CTE}\n" + "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _check_not_null_sql()
CHECK_PRIMARY_KEYS_SQL = _check_primary_keys_sql()
CHECK_UNIQUE_SQL = _check_unique_sql()
CHECK_FOREIGN_KEYS_SQL = _check_foreign_keys_sql()

CHECK_PREDICATES_SQL = f"""WITH {ENRICHED_CTE}
SELECT 'estudiante_modalidad' AS REGLA, count(*) AS FILAS,
       count(*) FILTER (WHERE NOT coalesce(modalidad IN ('V', 'P'), true)) AS VIOLACIONES
FROM student_registry
UNION ALL
SELECT 'actividad_modalidad', count(*),
       count(*) FILTER (WHERE NOT coalesce(modalidad IN ('V', 'P'), true)) FROM activity_catalog
UNION ALL
SELECT 'sesion_conteo', count(*),
       count(*) FILTER (WHERE NOT coalesce(asistentes <= inscritos, true)) FROM session_registry
UNION ALL
SELECT 'actividad_peso', count(*),
       count(*) FILTER (WHERE NOT coalesce(peso BETWEEN 0 AND 1, true)) FROM activity_catalog
UNION ALL
SELECT 'diccionario_coef', count(*),
       count(*) FILTER (WHERE NOT coalesce(coef_impacto BETWEEN 0 AND 1, true))
FROM feedback_dictionary
UNION ALL
SELECT 'fact_nota', count(*),
       count(*) FILTER (WHERE NOT coalesce(NOTA_CUANTITATIVA BETWEEN 0 AND 5, true)) FROM fact"""


def _check_types_sql() -> str:
    stored = {
        "student_registry": ("clave_unica", "id_estudiante", "nombre", "email", "materia",
                             "modalidad", "grupo", "grupo_proyecto"),
        "session_registry": ("uid_sesion", "materia", "grupo", "uid_grupo"),
        "activity_catalog": ("uid_actividad", "materia", "modalidad", "actividad", "hito",
                             "corte", "num_sesion"),
        "feedback_dictionary": ("cod_feedback", "concepto", "tipo_error", "materia"),
        "grade_sheet_online": ("uid_grupo", "id_estudiante", "nombre", "grupo_proyecto"),
        "grade_sheet_onsite": ("uid_grupo", "id_estudiante", "nombre", "grupo_proyecto"),
        "attendance_log": ("uid_sesion", "clave_unica_estudiante", "nombre", "uid_grupo",
                           "origen_dato"),
    }
    grades = {"grade_sheet_online": _ONLINE_COLS, "grade_sheet_onsite": _ONSITE_COLS}
    parts = []
    for table, cols in stored.items():
        for col in cols:
            limit = schemas.TEXT_LIMITS[col]
            parts.append(
                f"SELECT '{table}' AS TABLA, '{col}' AS COLUMNA, 'VARCHAR({limit})' AS LIMITE, "
                f"count(*) FILTER (WHERE length({col}) > {limit}) AS VIOLACIONES FROM {table}"
            )
        for col in grades.get(table, ()):
            v = _nan_null(col)
            parts.append(
                f"SELECT '{table}', '{col}', 'DECIMAL(3,2)', count(*) FILTER (WHERE {v} IS NOT NULL "
                f"AND NOT (abs({v}) < 10 AND round({v}, 2) = {v})) FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_TYPES_SQL = _check_types_sql()

ATTENDANCE_BY_GROUP_SQL = """
WITH current_marks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid_sesion, clave_unica_estudiante
                                 ORDER BY registrado_en DESC, id DESC) AS rn
    FROM attendance_log) WHERE rn = 1
),
rates AS (
  SELECT uid_grupo AS UID_GRUPO, clave_unica_estudiante AS CLAVE_UNICA_ESTUDIANTE,
         count_if(asistencia_bool)::DOUBLE / count(*) AS TASA_ASISTENCIA
  FROM current_marks GROUP BY ALL
),
modality AS (
  SELECT clave_unica, min(modalidad) AS MODALIDAD FROM student_registry GROUP BY clave_unica
)
SELECT r.UID_GRUPO, m.MODALIDAD, count(*) AS ESTUDIANTES, avg(r.TASA_ASISTENCIA) AS TASA_PROMEDIO,
       count_if(r.TASA_ASISTENCIA < 0.40) AS CRITICOS,
       count_if(r.TASA_ASISTENCIA >= 0.40 AND r.TASA_ASISTENCIA < 0.70) AS MODERADOS,
       count_if(r.TASA_ASISTENCIA >= 0.70) AS BAJOS
FROM rates r LEFT JOIN modality m ON r.CLAVE_UNICA_ESTUDIANTE = m.clave_unica
GROUP BY ALL
"""

ORPHAN_SESSION_MATCHES_SQL = f"""WITH {ENRICHED_CTE}, {ATTENDANCE_CTE},
orphans AS (
  SELECT UID_GRUPO, NUM_SESION, count(*) AS FILAS FROM with_session
  WHERE UID_ACTIVIDAD IS NOT NULL AND UID_SESION IS NULL GROUP BY ALL
),
matches AS (
  SELECT o.UID_GRUPO, o.NUM_SESION, r.uid_sesion AS UID_SESION, r.uid_grupo AS UID_GRUPO_REGISTRADO,
         (SELECT count(*) FROM conformed c WHERE c.uid_sesion = r.uid_sesion AND c.uid_grupo = o.UID_GRUPO) AS MARCAS
  FROM orphans o JOIN session_registry r
    ON regexp_full_match(o.NUM_SESION, '[0-9]+') AND try_cast(o.NUM_SESION AS BIGINT) = r.sesion
)
SELECT o.UID_GRUPO, o.NUM_SESION, m.UID_SESION, m.UID_GRUPO_REGISTRADO, coalesce(m.MARCAS, 0) AS MARCAS, o.FILAS
FROM orphans o LEFT JOIN (SELECT * FROM matches WHERE MARCAS > 0) m
  ON o.UID_GRUPO = m.UID_GRUPO AND o.NUM_SESION = m.NUM_SESION"""

STUDENT_HISTORY_SQL = f"""WITH {ENRICHED_CTE}, {ATTENDANCE_CTE},
marks AS (
  SELECT c.clave_unica_estudiante AS K, c.uid_sesion AS S, c.fecha AS FECHA, c.asistencia_bool AS ASISTENCIA,
         (SELECT count_if(d.asistencia_bool)::DOUBLE / count(*) FROM conformed d
          WHERE d.clave_unica_estudiante IS NOT DISTINCT FROM c.clave_unica_estudiante AND d.fecha <= c.fecha) AS TASA
  FROM conformed c
),
earned AS (
  SELECT CLAVE_UNICA_ESTUDIANTE AS K, coalesce(UID_SESION, 'SESION_NO_REGISTRADA') AS S,
         count(NOTA_CUANTITATIVA) AS NOTAS, round(sum(IMPACTO_REAL), 4) AS IMPACTO
  FROM fact WHERE CLAVE_UNICA_ESTUDIANTE IS NOT NULL GROUP BY ALL
)
SELECT coalesce(m.K, e.K) AS CLAVE_UNICA_ESTUDIANTE, coalesce(m.S, e.S) AS UID_SESION, m.FECHA, m.ASISTENCIA,
       m.TASA AS TASA_A_LA_FECHA,
       CASE WHEN m.TASA < 0.40 THEN 'Crítico' WHEN m.TASA < 0.70 THEN 'Moderado' WHEN m.TASA IS NOT NULL THEN 'Bajo' END
         AS RIESGO,
       coalesce(e.NOTAS, 0) AS NOTAS, e.IMPACTO
FROM marks m FULL JOIN earned e ON m.K = e.K AND m.S = e.S"""

# Each decided grade's latest decision, over all decisions or only those with a code of the dictionary.
_LATEST_DECISION = """SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid_sesion, clave_unica_estudiante, uid_actividad
                                 ORDER BY decidido_en DESC, id DESC) AS place
    FROM feedback_decisions{condition}) WHERE place = 1 AND cod_feedback IS NOT NULL"""
CHOSEN_CTE = f"""chosen AS (
  {_LATEST_DECISION.format(condition='''
    WHERE cod_feedback IS NULL OR cod_feedback IN (SELECT cod_feedback FROM feedback_dictionary)''')}
)"""

# Fact rows that the declared table accepts.
ACCEPTED_CTE = """accepted AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY UID_SESION, CLAVE_UNICA_ESTUDIANTE, UID_ACTIVIDAD) AS copies FROM fact)
  WHERE copies = 1 AND NOTA_CUANTITATIVA BETWEEN 0 AND 5 AND round(NOTA_CUANTITATIVA, 2) = NOTA_CUANTITATIVA
    AND IMPACTO_REAL IS NOT NULL
    AND UID_SESION IN (SELECT uid_sesion FROM session_registry)
    AND CLAVE_UNICA_ESTUDIANTE IN (SELECT clave_unica FROM student_registry)
    AND UID_ACTIVIDAD IN (SELECT uid_actividad FROM activity_catalog)
)"""

FEEDBACK_LETTERS_SQL = f"""WITH {ENRICHED_CTE}, {ACCEPTED_CTE}, {CHOSEN_CTE},
lines AS (
  SELECT a.CLAVE_UNICA_ESTUDIANTE AS K, c.actividad || ': ' || d.mensaje AS line,
         CAST(s.sesion AS DOUBLE) AS number, a.UID_ACTIVIDAD AS activity, a.UID_SESION AS session
  FROM accepted a
  JOIN chosen x ON x.uid_sesion = a.UID_SESION AND x.clave_unica_estudiante = a.CLAVE_UNICA_ESTUDIANTE
    AND x.uid_actividad = a.UID_ACTIVIDAD
  JOIN feedback_dictionary d ON d.cod_feedback = x.cod_feedback
  JOIN activity_catalog c ON c.uid_actividad = a.UID_ACTIVIDAD
  JOIN session_registry s ON s.uid_sesion = a.UID_SESION
)
SELECT K AS CLAVE_UNICA_ESTUDIANTE, (SELECT min(nombre) FROM student_registry WHERE clave_unica = K) AS NOMBRE,
       (SELECT min(email) FROM student_registry WHERE clave_unica = K) AS EMAIL,
       list(line ORDER BY number, activity, session) AS MENSAJES
FROM lines GROUP BY K"""

ESTIMATE_REVIEW_SQL = f"""WITH {ENRICHED_CTE},
latest AS ({_LATEST_DECISION.format(condition='')}),
decided AS (
  SELECT e.MATERIA, e.TRAMO, x.cod_feedback AS code,
         coalesce(x.cod_feedback <> 'SIN_CODIGO_DISPONIBLE'
                  AND list_contains(string_split(e.COD_FEEDBACK_ESTIMADO, '|'), x.cod_feedback), false) AS hit
  FROM enriched e JOIN latest x ON x.uid_sesion = e.UID_SESION
    AND x.clave_unica_estudiante = e.CLAVE_UNICA_ESTUDIANTE AND x.uid_actividad = e.UID_ACTIVIDAD
),
missed AS (
  SELECT MATERIA, TRAMO, code FROM decided WHERE NOT hit GROUP BY MATERIA, TRAMO, code
  QUALIFY row_number() OVER (PARTITION BY MATERIA, TRAMO ORDER BY count(*) DESC, code) = 1
)
SELECT d.MATERIA, d.TRAMO, count(*) AS DECIDIDAS, count_if(hit) AS ACERTADAS,
       count_if(hit)::DOUBLE / count(*) AS PROPORCION, any_value(m.code) AS CODIGO_OMITIDO
FROM decided d LEFT JOIN missed m ON m.MATERIA IS NOT DISTINCT FROM d.MATERIA AND m.TRAMO IS NOT DISTINCT FROM d.TRAMO
GROUP BY d.MATERIA, d.TRAMO"""

REPAIR_SESSION_REGISTRY_SQL = f"""WITH {ATTENDANCE_CTE},
counted AS (SELECT uid_sesion, uid_grupo, count(*) AS n FROM conformed GROUP BY ALL),
found AS (
  SELECT r.uid_sesion AS UID_SESION, r.sesion AS SESION, r.uid_grupo AS UID_GRUPO_REGISTRADO,
         coalesce((SELECT c.uid_grupo FROM counted c WHERE c.uid_sesion = r.uid_sesion ORDER BY c.n DESC, c.uid_grupo LIMIT 1),
                  r.uid_grupo) AS UID_GRUPO,
         coalesce((SELECT sum(c.n) FROM counted c WHERE c.uid_sesion = r.uid_sesion), 0)::BIGINT AS MARCAS
  FROM session_registry r
)
SELECT *, first_value(UID_SESION) OVER (PARTITION BY UID_GRUPO, SESION ORDER BY MARCAS DESC, UID_SESION) AS UID_SESION_VIGENTE
FROM found"""

OVERLAPPING_ATTENDANCE_SQL = f"""WITH {ATTENDANCE_CTE},
present AS (
  SELECT DISTINCT regexp_replace(c.clave_unica_estudiante, '_[^_]*$', '') AS who, c.uid_sesion AS id,
         s.timestamp_inicio AS a, s.timestamp_fin AS b
  FROM conformed c JOIN session_registry s ON s.uid_sesion = c.uid_sesion
  WHERE c.asistencia_bool AND s.timestamp_inicio < s.timestamp_fin
)
SELECT x.who AS ID_ESTUDIANTE, x.id AS UID_SESION_1, y.id AS UID_SESION_2, greatest(x.a, y.a) AS INICIO, least(x.b, y.b) AS FIN
FROM present x JOIN present y ON x.who = y.who AND x.a < y.b AND y.a < x.b AND (x.a, x.id) < (y.a, y.id)"""
