"""Spark session defaults and shared scratch locations.

The jobs never collect data to the driver; they rely on adaptive query
execution to size shuffles, convert small joins to broadcasts (Spark's own
size check) and split skewed join partitions at run time.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Scratch folders named since the innermost open scope began, if one is open.
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)

# Settings the jobs are designed around.  Shuffle partition counts are left to
# the caller: a cluster sets them for its data volume, tests use a handful.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "academetrics",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set
    on the context).  Only a local-mode session without one gets a private
    temporary folder; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so checkpoints and job state survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="academetrics-ckpt-")
        log.warning("no checkpoint folder configured; using %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{purpose}-{uuid.uuid4().hex}"
    owned = _scratch_paths.get()
    if owned is not None:
        owned.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Own the scratch folders named inside the scope, and remove them when it ends.

    Write every result inside the scope: a lazy DataFrame built there may still
    read the folders.  Folders named outside any scope stay, for the same reason.
    """
    paths: list[str] = []
    token = _scratch_paths.set(paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for name in paths:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
