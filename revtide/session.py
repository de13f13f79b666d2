"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

SCRATCH_SUBDIR = "revtide"


def local_session(cores: int | str = "*", app: str = "revtide", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect.

    Adaptive execution coalesces shuffle partitions and splits skewed join
    partitions at run time; the session time zone is pinned to UTC so that
    timestamps read the same everywhere.  On a cluster, build the session
    with the same settings through ``spark-submit`` instead.
    """
    n = os.cpu_count() if cores == "*" else int(cores)
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or max(2, n)))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints here, so a lost
    executor never takes state with it.  When the setting is missing on a
    local master a private temporary folder is used; on a cluster the setting
    is required, because a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="revtide-scratch-")
        # The context keeps the folder; a running session takes no new value for the setting.
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")


_scopes = threading.local()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch root for one intermediate table."""
    path = f"{scratch_root(spark)}/{SCRATCH_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"
    for made in getattr(_scopes, "stack", []):
        made.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, when the block ends, the scratch folders created inside it.

    Only folders this process created through :func:`scratch_path` during
    the block are removed, and only after the block finished; DataFrames
    that read them must not be used afterwards.
    """
    made: list[str] = []
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append(made)
    try:
        yield made
    finally:
        stack.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            fs = p.getFileSystem(conf)
            if fs.exists(p):
                fs.delete(p, True)
