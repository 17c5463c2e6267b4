"""Business rules of the feedback ledger and the attendance reports.

The values here must match the grading policy exactly: band limits, band
labels, candidate-code rules, sheet column maps and risk cut-offs.
"""

from __future__ import annotations

from decimal import Decimal

MIN_GRADE = 0.0
MAX_GRADE = 5.0

# Grade bands: right-closed upper limits and their labels, lowest first.
# Anything at or below 1.0 (negatives too) is NULO_PLAG; above 5.0 has no band.
BAND_UPPER_LIMITS: tuple[float, ...] = (1.0, 2.0, 3.0, 4.0, 4.5, 5.0)
BAND_LABELS: tuple[str, ...] = (
    "NULO_PLAG",
    "DEFICIENTE",
    "INSUFICIENTE",
    "ACEPTABLE",
    "SOBRESALIENTE",
    "EXCELENTE",
)

# Placeholder when a known subject has no dictionary code for a band.
NO_CODE = "SIN_CODIGO_DISPONIBLE"
# Fixed candidate lists of the lowest and highest bands, and the code always
# appended to the SOBRESALIENTE list.
NULO_PLAG_CODES = "GEN_NULO|GEN_PLAG"
EXCELENTE_CODES = "GEN_OK"
LATE_CODE = "GEN_TARD"
CODE_SEPARATOR = "|"

# Dictionary coefficient selecting each band's codes: (low, high), inclusive.
BAND_COEFFICIENTS: dict[str, tuple[Decimal, Decimal]] = {
    "DEFICIENTE": (Decimal("0.20"), Decimal("0.20")),
    "INSUFICIENTE": (Decimal("0.40"), Decimal("0.50")),
    "ACEPTABLE": (Decimal("0.60"), Decimal("0.70")),
    "SOBRESALIENTE": (Decimal("0.80"), Decimal("0.80")),
}

# Sheet column (after header normalisation) -> activity code, per modality.
ONLINE_ACTIVITY_MAP: dict[str, str] = {
    "QUIZ_1": "QUIZ1",
    "PARCIAL_1": "PARCIAL1",
    "PARCIAL_2": "PARCIAL2",
    "QUIZ_2": "QUIZ2",
    "QUIZ_3": "QUIZ3",
    "AUTOEVALUACION": "AUTO",
    "COEVALUACION": "COE",
    "ACA_FINAL": "PROY_FINAL",
}
ONSITE_ACTIVITY_MAP: dict[str, str] = {
    "QUIZ_1": "QUIZ1",
    "IDEA": "IDEA",
    "PARCIAL_1": "PARCIAL1",
    "DEBATE": "DEBATE",
    "PROY_DES": "PROY_DES",
    "PITCH": "PITCH",
    "QUIZ_2": "QUIZ2",
    "AUTOEVALUACION": "AUTO",
    "COEVALUACION": "COE",
    "ACA_FINAL": "FINAL",
}
ONLINE = "V"
ONSITE = "P"
MODALITIES: tuple[str, ...] = (ONLINE, ONSITE)
ACTIVITY_MAPS: dict[str, dict[str, str]] = {
    ONLINE: ONLINE_ACTIVITY_MAP,
    ONSITE: ONSITE_ACTIVITY_MAP,
}

# The seven columns of the exported fact, in order.
FACT_COLUMNS: tuple[str, ...] = (
    "UID_SESION",
    "CLAVE_UNICA_ESTUDIANTE",
    "UID_ACTIVIDAD",
    "NOTA_CUANTITATIVA",
    "IMPACTO_REAL",
    "COD_FEEDBACK",
    "COD_FEEDBACK_ESTIMADO",
)

# Attendance risk: below 0.40 critical, below 0.70 moderate, otherwise low.
CRITICAL_RISK = 0.40
MODERATE_RISK = 0.70
RISK_CRITICAL = "Crítico"
RISK_MODERATE = "Moderado"
RISK_LOW = "Bajo"
RISK_ORDER: tuple[str, ...] = (RISK_CRITICAL, RISK_MODERATE, RISK_LOW)

# Session rankings consider sessions with at least this many logged students.
MIN_RANKED_ENROLMENT = 15
DEFAULT_RANKING_SIZE = 15
RANKING_TOP = "MAYOR_PARTICIPACION"
RANKING_BOTTOM = "MENOR_PARTICIPACION"

# Attendance histogram: equal bins on [0, 1].
HISTOGRAM_BINS = 20
# Points at which a fitted trend line is evaluated on [0, 1].
TREND_POINTS = 100

# Placeholder session for grades whose session could not be resolved.
FALLBACK_SESSION = "SESION_NO_REGISTRADA"
