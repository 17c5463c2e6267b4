"""Attendance counts kept current while marks arrive as a stream.

Marks can arrive in any order and batching, twice, corrected later with the
opposite value, or days late.  A stored table holds every mark that came, and the
totals of every session (or student).  Each micro-batch does two things:

1. *Marks.*  It is added to the table of marks.
2. *Totals.*  Each (session, student) pair of the batch is looked up among the
   marks that came before.  The current mark is the one with the latest
   ``registrado_en``, then the larger ``id``; where the batch brings a new pair, or
   changes the current mark of an old one, the difference is added to the totals.

Both go into the same version of the table, so readers see it before or after a
batch.  The query keeps its progress in a checkpoint folder.  A batch that is
replayed after a stop finds its own marks and makes no difference, so no mark is
lost or counted twice.  All of it is grouping and joining by Spark; no code runs
for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.functions.scales import risk_class
from academetrics.operators.attendance import registry_modality
from academetrics.sources.versions import commit, latest, read_parts, write_part

PAIR = ["uid_sesion", "clave_unica_estudiante"]
MARK = ["registrado_en", "id", "asistencia_bool"]


def _differences(earlier: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """What a batch changes in the totals of ``key``, as rows of asistentes and marcas to add.

    Pairs are found and sorted by their hash first: their texts begin alike and
    are slow to compare.
    """
    pair = F.xxhash64(*PAIR).alias("_pair")
    rows = batch.select(pair, *PAIR, F.struct(*MARK).alias("_mark"), F.lit(False).alias("_old"))
    if earlier is not None:
        old = earlier.select(pair, *PAIR, F.struct(*MARK).alias("_mark"), F.lit(True).alias("_old"))
        rows = rows.unionByName(old.join(batch.select(pair).distinct(), "_pair", "left_semi"))
    current = rows.groupBy("_pair", *PAIR).agg(F.max("_mark").alias("_now"), F.max(F.when(F.col("_old"), F.col("_mark"))).alias("_before"))
    attended = "CAST(coalesce({}.asistencia_bool, false) AS LONG)"
    return current.selectExpr(
        key, f"{attended.format('_now')} - {attended.format('_before')} AS asistentes", "IF(_before IS NULL, 1L, 0L) AS marcas"
    ).filter("asistentes <> 0 OR marcas <> 0")


def _add_batch(batch: DataFrame, root: str, key: str) -> None:
    """Add a batch to the marks stored at ``root``, and what it changes to the totals of ``key``."""
    spark = batch.sparkSession
    before = latest(spark, root)
    folder = write_part(batch.select(*PAIR, *MARK), root, "marks")
    rows = _differences(read_parts(spark, root, before, "marks/"), spark.read.parquet(f"{root}/{folder}"), key)
    totals = read_parts(spark, root, before, "totals")
    rows = rows if totals is None else totals.unionByName(rows)
    summed = rows.groupBy(key).agg(F.sum("asistentes").alias("asistentes"), F.sum("marcas").alias("marcas"))
    added = {f"marks/{before.number + 1}": folder, "totals": write_part(summed, root, "totals")}
    commit(spark, root, before, {**before.parts, **added})


def start_totals(
    spark: SparkSession, key: str, source_dir: str, schema, output_dir: str, checkpoint_dir: str,
    files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start the query from marks in ``source_dir`` to the stored marks and totals of ``key`` in ``output_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        _add_batch(batch, output_dir, key)

    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def _totals(spark: SparkSession, key: str, output_dir: str) -> DataFrame:
    stored = read_parts(spark, output_dir, latest(spark, output_dir), "totals")
    return spark.createDataFrame([], f"{key} string, asistentes long, marcas long") if stored is None else stored


_RATE = "try_divide(CAST(asistentes AS DOUBLE), marcas) AS TASA_ASISTENCIA"


def session_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Attendees, logged marks and rate of every session, as last stored."""
    return _totals(spark, "uid_sesion", output_dir).selectExpr(
        "uid_sesion AS UID_SESION", "asistentes AS ASISTENTES", "marcas AS INSCRITOS", _RATE
    )


def student_rates(spark: SparkSession, output_dir: str, students: DataFrame) -> DataFrame:
    """Attendance rate and risk class of every enrolment, as last stored, with its modality."""
    rates = _totals(spark, "clave_unica_estudiante", output_dir).selectExpr(
        "clave_unica_estudiante AS CLAVE_UNICA_ESTUDIANTE", _RATE
    )
    return rates.join(registry_modality(students), "CLAVE_UNICA_ESTUDIANTE", "left").select(
        "CLAVE_UNICA_ESTUDIANTE", "MODALIDAD", "TASA_ASISTENCIA", risk_class("TASA_ASISTENCIA").alias("RIESGO")
    )


def _update(
    spark: SparkSession, key: str, name: str, source_dir: str, schema, state_dir: str, files_per_trigger: int | None
) -> str:
    """Process every mark available in ``source_dir``; returns the folder of the stored totals."""
    root = state_dir.rstrip("/")
    output = f"{root}/{name}"
    _run(start_totals(spark, key, source_dir, schema, output, f"{root}/_checkpoints/{name}", files_per_trigger))
    return output


def stream_session_counts(
    spark: SparkSession, source_dir: str, schema, state_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every mark available in ``source_dir`` and return the session counts.

    ``state_dir`` holds the marks, the output table and the checkpoint; calling
    again after more files arrive continues from there.
    """
    return session_counts(spark, _update(spark, "uid_sesion", "session_counts", source_dir, schema, state_dir, files_per_trigger))


def stream_student_rates(
    spark: SparkSession, source_dir: str, schema, students: DataFrame, state_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every mark available in ``source_dir`` and return the student rates."""
    output = _update(spark, "clave_unica_estudiante", "student_rates", source_dir, schema, state_dir, files_per_trigger)
    return student_rates(spark, output, students)
