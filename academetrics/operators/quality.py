"""Data-quality findings and declared-constraint checks.

Every check returns its findings as a table and leaves the data intact.
Checks over keys first aggregate the child rows per key value (combined on
the map side, so a key holding a large share of the rows is reduced before
the shuffle) and only then compare with the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from academetrics import rules, schemas
from academetrics.functions.sql import double_literal, ident, text_literal


def _column(df: DataFrame, name: str) -> str | None:
    """Stored name of ``name`` in ``df``, matched regardless of case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------- fact findings


def unmatched_activities(with_activity: DataFrame) -> DataFrame:
    """(subject, modality, activity) combinations that resolve to no catalog row."""
    return (
        with_activity.filter(F.col("UID_ACTIVIDAD").isNull())
        .groupBy("MATERIA", "MODALIDAD", "ACTIVIDAD")
        .agg(F.count(F.lit(1)).alias("FILAS"))
    )


def orphan_sessions(with_session: DataFrame) -> DataFrame:
    """Resolved activities whose group and session number have no registry row."""
    return (
        with_session.filter(F.col("UID_ACTIVIDAD").isNotNull() & F.col("UID_SESION").isNull())
        .groupBy("UID_GRUPO", "NUM_SESION", "UID_ACTIVIDAD")
        .agg(F.count(F.lit(1)).alias("FILAS"))
    )


def orphan_session_matches(orphans: DataFrame, sessions: DataFrame, conformed: DataFrame) -> DataFrame:
    """The registered sessions that each orphan session's group really attended.

    ``orphans`` are the rows of :func:`orphan_sessions`, ``conformed`` the
    current attendance marks.  A registered session matches if it has the same
    whole number (``'06'`` is 6) and marks under the orphan's group code, which
    shows a session registered under a mistyped group or a padded number.
    MARCAS counts those marks.  An orphan without a match stays, with nulls.
    Marks are counted per session and group before any join.
    """
    number = "CASE WHEN rlike(NUM_SESION, '^[0-9]+$') THEN try_cast(NUM_SESION AS BIGINT) END"
    wanted = (
        orphans.groupBy("UID_GRUPO", "NUM_SESION").agg(F.sum("FILAS").alias("FILAS")).withColumn("_number", F.expr(number))
    )
    marks = conformed.groupBy(F.col("uid_sesion").alias("UID_SESION"), F.col("uid_grupo").alias("UID_GRUPO")).agg(
        F.count(F.lit(1)).alias("MARCAS")
    )
    registered = sessions.selectExpr(
        "uid_sesion AS UID_SESION", "uid_grupo AS UID_GRUPO_REGISTRADO", "CAST(CAST(sesion AS DOUBLE) AS BIGINT) AS _number"
    )
    attended = marks.join(registered, "UID_SESION")
    return wanted.join(attended, ["UID_GRUPO", "_number"], "left").select(
        "UID_GRUPO",
        "NUM_SESION",
        "UID_SESION",
        "UID_GRUPO_REGISTRADO",
        F.coalesce("MARCAS", F.lit(0).cast("long")).alias("MARCAS"),
        "FILAS",
    )


def _registry_keys(students: DataFrame) -> DataFrame:
    return students.select(F.col("clave_unica").alias("CLAVE_UNICA_ESTUDIANTE")).distinct()


def unknown_students(fact: DataFrame, students: DataFrame) -> DataFrame:
    """Enrolment keys of the fact missing from the student registry, with row counts."""
    per_key = (
        fact.filter(F.col("CLAVE_UNICA_ESTUDIANTE").isNotNull())
        .groupBy("CLAVE_UNICA_ESTUDIANTE")
        .agg(F.count(F.lit(1)).alias("FILAS"))
    )
    return per_key.join(_registry_keys(students), "CLAVE_UNICA_ESTUDIANTE", "left_anti")


def out_of_range(grade: Column) -> Column:
    return grade.isNotNull() & ((grade < rules.MIN_GRADE) | (grade > rules.MAX_GRADE))


def grades_out_of_range(fact: DataFrame) -> DataFrame:
    """Fact rows whose grade lies outside [0, 5]."""
    return fact.filter(out_of_range(F.col("NOTA_CUANTITATIVA")))


def exact_duplicates(fact: DataFrame) -> DataFrame:
    """Row values occurring more than once (null equals null), with their count."""
    counts = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("VECES"))
    return counts.filter(F.col("VECES") > 1)


def feedback_gaps(enriched: DataFrame) -> DataFrame:
    """Rows whose estimate is the no-code placeholder, by subject and band."""
    return (
        enriched.filter(F.col("COD_FEEDBACK_ESTIMADO") == rules.NO_CODE)
        .groupBy("MATERIA", "TRAMO")
        .agg(F.count(F.lit(1)).alias("FILAS"))
    )


def quality_summary(fact: DataFrame, students: DataFrame) -> DataFrame:
    """Total rows, valid rows and their share, and rows without an estimable code.

    A row is valid when activity, session and a registered student resolve,
    its grade is present and in range, and no identical row exists.  The fact
    is first reduced to its distinct row values with their multiplicity, so
    copies of one row collapse before any join.
    """
    distinct_rows = fact.groupBy(*rules.FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    registered = _registry_keys(students).withColumn("_known", F.lit(True))
    flagged = distinct_rows.join(registered, "CLAVE_UNICA_ESTUDIANTE", "left")
    grade = F.col("NOTA_CUANTITATIVA")
    valid = (
        F.col("UID_ACTIVIDAD").isNotNull()
        & F.col("UID_SESION").isNotNull()
        & F.col("_known").isNotNull()
        & grade.isNotNull()
        & grade.between(rules.MIN_GRADE, rules.MAX_GRADE)
        & (F.col("_n") == 1)
    )
    totals = flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0).cast("long")).alias("TOTAL_FILAS"),
        F.coalesce(F.sum(F.when(valid, F.col("_n"))), F.lit(0).cast("long")).alias(
            "FILAS_VALIDAS"
        ),
        F.coalesce(
            F.sum(F.when(F.col("COD_FEEDBACK_ESTIMADO") == rules.NO_CODE, F.col("_n"))),
            F.lit(0).cast("long"),
        ).alias("FILAS_SIN_CODIGO"),
    )
    return totals.select(
        "TOTAL_FILAS",
        "FILAS_VALIDAS",
        F.try_divide(F.col("FILAS_VALIDAS") * F.lit(100.0), F.col("TOTAL_FILAS")).alias(
            "PORCENTAJE_VALIDAS"
        ),
        "FILAS_SIN_CODIGO",
    )


# ---------------------------------------------------------- declared constraints


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of every declared required column, zero counts included.

    One aggregation pass per table computes all of its counts together.
    """
    parts = []
    for table, required in schemas.REQUIRED_COLUMNS.items():
        df = tables[table]
        counts = []
        for name in required:
            stored = _column(df, name)
            test = "true" if stored is None else f"{ident(stored)} IS NULL"
            counts.append(F.expr(f"count_if({test})").alias(f"c{len(counts)}"))
        rows = ", ".join(f"{text_literal(name)}, c{i}" for i, name in enumerate(required))
        parts.append(
            df.agg(*counts).selectExpr(
                f"{text_literal(table)} AS TABLA", f"stack({len(required)}, {rows}) AS (COLUMNA, NULOS)"
            )
        )
    return _union_all(parts)


def _key_sql(df: DataFrame, key: Sequence[str], table: str) -> list[str]:
    """Key parts as text; the session number as integer text."""
    parts = []
    for name in key:
        stored = ident(_column(df, name) or name)
        if table == schemas.SESSIONS and name == "sesion":
            parts.append(f"CAST(CAST(CAST({stored} AS DOUBLE) AS BIGINT) AS STRING)")
        else:
            parts.append(f"CAST({stored} AS STRING)")
    return parts


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key values held by more than one row or containing a null part."""
    parts = []
    for table, key in schemas.PRIMARY_KEYS.items():
        df = tables[table]
        cols = _key_sql(df, key, table)
        k2 = cols[1] if len(cols) > 1 else "CAST(NULL AS STRING)"
        keyed = df.selectExpr(f"{cols[0]} AS K1", f"{k2} AS K2")
        counts = keyed.groupBy("K1", "K2").agg(F.count(F.lit(1)).alias("FILAS"))
        null_part = "K1 IS NULL OR K2 IS NULL" if len(cols) > 1 else "K1 IS NULL"
        bad = counts.filter(f"FILAS > 1 OR {null_part}")
        parts.append(bad.selectExpr(f"{text_literal(table)} AS TABLA", "K1", "K2", "FILAS"))
    return _union_all(parts)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Natural-key values held by more than one row; rows with a null key part are exempt.

    ``tables`` must also hold the feedback fact under the name ``fact``.
    """
    parts = []
    for table, key in schemas.NATURAL_KEYS.items():
        df = tables[table]
        cols = _key_sql(df, key, table)
        padded = cols + ["CAST(NULL AS STRING)"] * (3 - len(cols))
        keyed = df.selectExpr(*[f"{c} AS K{i + 1}" for i, c in enumerate(padded)])
        keyed = keyed.filter(" AND ".join(f"K{i + 1} IS NOT NULL" for i in range(len(cols))))
        counts = keyed.groupBy("K1", "K2", "K3").agg(F.count(F.lit(1)).alias("FILAS"))
        parts.append(
            counts.filter("FILAS > 1").selectExpr(
                f"{text_literal(table)} AS TABLA", "K1", "K2", "K3", "FILAS"
            )
        )
    return _union_all(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child values that reference no parent row; nulls pass.

    Each child row becomes one (relation, value) pair per reference, so a child
    table is read once; the pairs are counted before they meet the distinct
    parent keys, so a value held by many rows is reduced inside each task first.
    ``tables`` must also hold the feedback fact under the name ``fact``.
    """
    pairs: dict[str, list[str]] = {}
    parents = []
    for child, child_col, parent, parent_col in schemas.FOREIGN_KEYS:
        relation = text_literal(f"{child}.{child_col}>{parent}.{parent_col}")
        stored = ident(_column(tables[child], child_col) or child_col)
        pairs.setdefault(child, []).append(f"{relation}, CAST({stored} AS STRING)")
        key = ident(_column(tables[parent], parent_col) or parent_col)
        parents.append(tables[parent].selectExpr(f"{relation} AS RELACION", f"CAST({key} AS STRING) AS VALOR"))
    values = _union_all(
        [
            tables[child].selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (RELACION, VALOR)")
            for child, rows in pairs.items()
        ]
    )
    counted = values.filter("VALOR IS NOT NULL").groupBy("RELACION", "VALOR").agg(F.count(F.lit(1)).alias("FILAS"))
    return counted.join(_union_all(parents).distinct(), ["RELACION", "VALOR"], "left_anti")


def check_predicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows checked and rows failing for each declared row check; unknown passes.

    ``tables`` must also hold the feedback fact under the name ``fact``.
    """
    modalities = list(rules.MODALITIES)
    checks = [
        ("estudiante_modalidad", schemas.STUDENTS, F.col("modalidad").isin(*modalities)),
        ("actividad_modalidad", schemas.ACTIVITIES, F.col("modalidad").isin(*modalities)),
        ("sesion_conteo", schemas.SESSIONS, F.col("asistentes") <= F.col("inscritos")),
        ("actividad_peso", schemas.ACTIVITIES, F.col("peso").between(0, 1)),
        ("diccionario_coef", schemas.DICTIONARY, F.col("coef_impacto").between(0, 1)),
        (
            "fact_nota",
            schemas.FACT,
            F.col("NOTA_CUANTITATIVA").between(rules.MIN_GRADE, rules.MAX_GRADE),
        ),
    ]
    parts = []
    for rule, table, predicate in checks:
        parts.append(
            tables[table].agg(
                F.lit(rule).alias("REGLA"),
                F.count(F.lit(1)).alias("FILAS"),
                F.count_if(~F.coalesce(predicate, F.lit(True))).alias("VIOLACIONES"),
            )
        )
    return _union_all(parts)


def fits_grade_precision(value: Column) -> Column:
    """True when a double fits decimal(3,2): two decimals at most, below 10 in size."""
    precision, scale = schemas.GRADE_PRECISION
    bound = float(10 ** (precision - scale))
    return (F.abs(value) < bound) & (F.round(value, scale) == value)


def check_types(tables: Mapping[str, DataFrame], grade_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Values that do not fit their declared text length or decimal precision.

    ``grade_columns`` names the decimal(3,2) grade columns of each sheet.  One
    aggregation pass per table counts every check of that table.
    """
    precision, scale = schemas.GRADE_PRECISION
    bound = double_literal(10 ** (precision - scale))
    parts = []
    for table in schemas.INPUT_TABLES:
        df = tables[table]
        checks = []
        for stored in df.columns:
            limit = schemas.TEXT_LIMITS.get(stored.lower())
            if limit is not None:
                counted = f"count_if(char_length(CAST({ident(stored)} AS STRING)) > {limit})"
                checks.append((stored.lower(), f"VARCHAR({limit})", counted))
        for name in grade_columns.get(table, ()):
            stored = _column(df, name)
            if stored is None:
                continue
            value = f"nanvl(CAST({ident(stored)} AS DOUBLE), CAST(NULL AS DOUBLE))"
            fits = f"(abs({value}) < {bound} AND round({value}, {scale}) = {value})"
            counted = f"count_if({value} IS NOT NULL AND NOT {fits})"
            checks.append((name.lower(), f"DECIMAL({precision},{scale})", counted))
        if not checks:
            continue
        wide = (
            df.agg(*[F.expr(sql).alias(f"c{i}") for i, (_, _, sql) in enumerate(checks)])
        )
        rows = ", ".join(
            f"{text_literal(col)}, {text_literal(limit)}, c{i}"
            for i, (col, limit, _) in enumerate(checks)
        )
        stacked = wide.selectExpr(
            f"{text_literal(table)} AS TABLA",
            f"stack({len(checks)}, {rows}) AS (COLUMNA, LIMITE, VIOLACIONES)",
        )
        parts.append(stacked)
    return _union_all(parts)
