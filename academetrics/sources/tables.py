"""Read the stored tables of a run folder by name, and write tables by path.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  A missing table
fails at once with an error that names the path, before any job starts.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from os.path import realpath
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table inside a run folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; raise ``FileNotFoundError`` naming the path if it is absent."""
    path = table_path(base_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables at once, failing on the first missing one.

    Resolving a table lists its files and reads a Parquet footer; the tables
    are resolved from a few driver threads at the same time, so a job that
    reads seven tables waits for the slowest one rather than for all seven
    in turn.
    """
    wanted = list(dict.fromkeys(names))
    if len(wanted) <= 1:
        return {name: read_table(spark, base_dir, name) for name in wanted}
    with ThreadPoolExecutor(max_workers=min(8, len(wanted))) as pool:
        frames = list(pool.map(lambda name: read_table(spark, base_dir, name), wanted))
    return dict(zip(wanted, frames))


def write_tables(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables, by path, and read them back.

    Earlier tables at the paths are replaced.  A few driver threads submit the
    writes, so small tables don't wait for each other; the first failure is
    raised once all of them have ended.
    """

    def write(path: str) -> DataFrame:
        df = frames[path]
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(frames, pool.map(write, frames)))


def _place(path: str) -> tuple[str, str]:
    """File system and normalised path of a location; local links are followed."""
    parts = urlsplit(path)
    if len(parts.scheme) < 2 or parts.scheme == "file":
        return "", realpath(unquote(parts.path) if parts.scheme == "file" else path)
    return f"{parts.scheme}://{parts.netloc}", posixpath.normpath(parts.path)


def refuse_overlap(output: str, inputs: Iterable[str]) -> None:
    """Raise ``ValueError`` if replacing ``output`` would touch one of ``inputs``.

    That is if one is the other or lies inside it.
    """
    system, target = _place(output)
    for path in inputs:
        other_system, other = _place(path)
        if system == other_system and posixpath.commonpath([target, other]) in (target, other):
            raise ValueError(f"refusing to write to {output}: it would replace or mix with the input {path}")
