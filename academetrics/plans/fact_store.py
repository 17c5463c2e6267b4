"""The stored feedback fact: lasting ids, the codes that teachers assign, and past states.

The fact is delivered again and again as grades come in, each time as a whole.
The store keeps, as parts of one table (:mod:`academetrics.sources.versions`):

* ``ids/...``: the ID of every natural key that a delivery left out.  It is only
  appended to, so a grade keeps its ID, even after an absence;
* ``decisions/...``: every decision with a usable code, also for grades that are
  not in the fact (yet), and ``refused/...``: the others.  Both are only appended
  to, and the codes in the fact are derived from them;
* ``current/<delivery>``: the fact as last delivered, and since when each grade
  has stood;
* ``ended/<delivery>``: the grades that a delivery changed or removed.

Each delivery and each batch of decisions switches all its parts in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics import schemas
from academetrics.operators.decisions import KEY, latest_codes, split_by_dictionary, with_codes
from academetrics.operators.ordering import materialize, with_positions
from academetrics.session import scratch_scope
from academetrics.sources.versions import Version, commit, latest, read_parts, write_part

_VALUES = ["NOTA_CUANTITATIVA", "IMPACTO_REAL"]
_COLUMNS = [name for name, _ in schemas.DECLARED_COLUMNS[schemas.FACT]]
_ASSIGNED = (("ID", "long"), ("COD_FEEDBACK", "string"), ("DESDE", "int"))
_DECISION = "id long, uid_sesion string, clave_unica_estudiante string, uid_actividad string, cod_feedback string, decidido_en timestamp_ntz"


def _last_delivery(version: Version) -> int:
    return max((int(name.split("/")[1]) for name in version.parts if name.startswith("current/")), default=0)


def _codes(spark: SparkSession, root: str, version: Version) -> DataFrame:
    log = read_parts(spark, root, version, "decisions/")
    return latest_codes(spark.createDataFrame([], _DECISION) if log is None else log)


def _known(rows: DataFrame, root: str, before: Version, delivery: int, undone: str | None) -> DataFrame:
    """What the store knows of each key in the fact before ``delivery``: ID, standing version and code.

    If the delivery is loaded again, what it changed the last time (``undone``)
    stands again, and _coded is null: codes have to be looked up.
    """
    spark, names = rows.sparkSession, ["ID", *_VALUES, "DESDE", "COD_FEEDBACK"]
    current = read_parts(spark, root, before, "current/")
    if current is None:
        current = rows.limit(0).select(*KEY, *_VALUES, *[F.lit(None).cast(kind).alias(name) for name, kind in _ASSIGNED])
    known = current.withColumn("_coded", F.lit(True))
    if undone:
        earlier = spark.read.parquet(f"{root}/{undone}")
        first_seen = known.filter(F.col("DESDE") == delivery).join(earlier, KEY, "left_anti").select("ID", *KEY)
        standing = known.filter(F.col("DESDE") < delivery).select("ID", *KEY, *_VALUES, "DESDE")
        known = standing.unionByName(earlier.select(*standing.columns)).unionByName(first_seen, allowMissingColumns=True)
        known = known.withColumns({"COD_FEEDBACK": F.lit(None).cast("string"), "_coded": F.lit(None).cast("boolean")})
    return known.select(*KEY, "_coded", *[F.col(name).alias(f"_{name}") for name in names])


def _admitted(fresh: DataFrame, root: str, before: Version) -> DataFrame:
    """``fresh`` rows with the ID and the code of their key; keys met for the first time get new IDs."""
    spark = fresh.sparkSession
    highest = 0
    left = read_parts(spark, root, before, "ids/")
    if left is not None:
        fresh = fresh.join(left.select(*KEY, F.col("ID").alias("_left")), KEY, "left")
        fresh = fresh.withColumn("_ID", F.coalesce("_ID", "_left")).drop("_left")
    for ids in (left, read_parts(spark, root, before, "current/")):
        highest = max(highest, (ids.agg(F.max("ID")).first()[0] or 0) if ids is not None else 0)
    unseen = with_positions(fresh.filter("_ID IS NULL"), [], "_position")
    numbered = unseen.withColumn("_ID", F.col("_position") + highest).drop("_position")
    if before.parts:
        numbered = numbered.unionByName(fresh.filter("_ID IS NOT NULL"))
    coded = with_codes(numbered.withColumnRenamed("_COD_FEEDBACK", "COD_FEEDBACK"), _codes(spark, root, before))
    return coded.withColumnRenamed("COD_FEEDBACK", "_COD_FEEDBACK")


def load_delivery(root: str, rows: DataFrame, delivery: int | None = None) -> Version:
    """Replace the current fact by ``rows``, keeping ids and codes, and record what changed.

    ``rows`` are accepted fact rows, each natural key once, as
    :func:`academetrics.operators.loading.accepted_rows` returns them; an ID
    among them is ignored.  ``delivery`` numbers the deliveries, by default one
    after the other.  The last delivery can be loaded again, with the same or
    corrected rows: the store is then as if it had come only once.
    """
    spark = rows.sparkSession
    before = latest(spark, root)
    last = _last_delivery(before)
    delivery = delivery or last + 1
    if delivery < last:
        raise ValueError(f"delivery {delivery} is older than the last one in {root}, {last}")
    with scratch_scope(spark):
        return commit(spark, root, before, _delivered(rows, root, before, last, delivery))


def _delivered(rows: DataFrame, root: str, before: Version, last: int, delivery: int) -> dict[str, str]:
    """The parts of the store after a delivery, written.

    The arrived rows meet what is known of their keys in one join.  What stays,
    comes, changes or goes is then read from its stored result.
    """
    spark, parts = rows.sparkSession, dict(before.parts)
    known = _known(rows, root, before, delivery, parts.pop(f"ended/{delivery}", None))
    arrived = rows.select(*KEY, *_VALUES, "COD_FEEDBACK_ESTIMADO", F.lit(True).alias("_arrived"))
    met = arrived.join(known, KEY, "full")
    if last:
        met = materialize(met, "delivery", "zstd")
    unchanged = F.expr(" AND ".join(f"{name} <=> _{name}" for name in _VALUES))

    present = met.filter("_arrived AND _coded")
    fresh = met.filter("_arrived AND _coded IS NULL")
    if not last:
        present = _admitted(fresh, root, before)
    elif not fresh.isEmpty():
        present = present.unionByName(_admitted(fresh, root, before))
    since = F.when(unchanged & F.col("_DESDE").isNotNull(), F.col("_DESDE")).otherwise(F.lit(delivery)).alias("DESDE")
    assigned = {"ID": F.col("_ID").alias("ID"), "COD_FEEDBACK": F.col("_COD_FEEDBACK").alias("COD_FEEDBACK")}
    parts.pop(f"current/{last}", None)
    parts[f"current/{delivery}"] = write_part(present.select(*[assigned.get(c, F.col(c)) for c in _COLUMNS], since), root, "current")

    ended = met.filter(F.col("_DESDE").isNotNull() & (F.col("_arrived").isNull() | ~unchanged))
    state = [F.col(f"_{name}").alias(name) for name in (*_VALUES, "DESDE")]
    parts[f"ended/{delivery}"] = write_part(ended.select(assigned["ID"], *KEY, *state, F.lit(delivery).alias("HASTA")), root, "ended")
    if last:
        gone, left = met.filter("_arrived IS NULL").select(*KEY, assigned["ID"]), read_parts(spark, root, before, "ids/")
        name = f"ids/{before.number + 1}"
        parts[name] = write_part(gone if left is None else gone.join(left, KEY, "left_anti"), root, name)
    return parts


def _new_decisions(rows: DataFrame, log: DataFrame | None) -> DataFrame:
    """``rows`` whose id the log lacks, each id once.

    Ids that need care are searched first, in the id column alone, so that the
    other decisions need not move.
    """
    ids = rows.select("id", F.lit(False).alias("_logged"))
    if log is not None:
        ids = ids.unionByName(log.select("id", F.lit(True).alias("_logged")))
    counted = ids.groupBy("id").agg(F.count_if(~F.col("_logged")).alias("_copies"), F.bool_or("_logged").alias("_logged"))
    again = materialize(counted.filter("_copies > 1 OR _copies = 1 AND _logged").select("id", "_logged"), "repeated-decisions")
    single = rows.join(again, "id", "left_anti")
    copied = rows.join(again.filter("NOT _logged"), "id", "left_semi").dropDuplicates(["id"])
    return single.unionByName(copied).select(*rows.columns)


def add_decisions(root: str, decisions: DataFrame, dictionary: DataFrame) -> Version:
    """Add a batch of decisions to the log and bring the codes of the current fact up to date.

    ``decisions`` has the columns of the stored table of that name.  A code must
    be in the dictionary as exact text; other decisions are kept aside and
    change nothing.  Decisions that the log has already, by their id, are
    skipped.
    """
    spark = decisions.sparkSession
    before = latest(spark, root)
    parts, number = dict(before.parts), before.number + 1
    columns = [column.split() for column in _DECISION.split(", ")]
    batch = decisions.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])
    with scratch_scope(spark):
        for kind, rows in zip(("decisions", "refused"), split_by_dictionary(batch, dictionary)):
            new = _new_decisions(rows, read_parts(spark, root, before, f"{kind}/"))
            parts[f"{kind}/{number}"] = write_part(new, root, kind)
    last = _last_delivery(before)
    if last:
        current = read_parts(spark, root, before, "current/")
        coded = with_codes(current, _codes(spark, root, Version(number, parts)))
        parts[f"current/{last}"] = write_part(coded, root, "current")
    return commit(spark, root, before, parts)


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The declared fact table as last delivered, with the codes assigned so far."""
    stored = read_parts(spark, root, latest(spark, root), "current/")
    if stored is None:
        raise FileNotFoundError(f"no stored fact in {root}")
    return stored.select(*_COLUMNS)


def refused_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decisions whose code the dictionary lacked when they came."""
    refused = read_parts(spark, root, latest(spark, root), "refused/")
    return spark.createDataFrame([], _DECISION) if refused is None else refused


def grade_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every grade's versions: the deliveries from which (DESDE) and before which (HASTA) it stood.

    HASTA is null, and COD_FEEDBACK set, only for what stands in the current fact.
    """
    version = latest(spark, root)
    columns = ["ID", *KEY, *_VALUES, "COD_FEEDBACK", "DESDE", "HASTA"]
    current = read_parts(spark, root, version, "current/")
    if current is None:
        raise FileNotFoundError(f"no stored fact in {root}")
    ended = read_parts(spark, root, version, "ended/").withColumn("COD_FEEDBACK", F.lit(None).cast("string"))
    return current.withColumn("HASTA", F.lit(None).cast("int")).select(*columns).unionByName(ended.select(*columns))
