"""Reading tables and writing new versions of them.

A *store* is a folder of tables.  Table ``name`` is either a plain Parquet
export (``<root>/<name>.parquet``, file or folder) or a folder of versions
(``<root>/<name>/v-<stamp>-<id>/``).  A write always goes to a fresh version
folder; Spark's job commit marks it with ``_SUCCESS``, and readers take the
newest marked version.  So a table is replaced only after a write has fully
succeeded, a failed or interrupted run leaves the previous version readable,
and the input of a job is never the folder being written.

A large table with a ``date`` column can be kept *by day*: each write is a
version that holds some days whole
(``<root>/<name>/stored_version=<stamp>-<id>/date=<day>/``), and a reader takes
every day from the newest finished version that has it.  A run over one day
then writes one day.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtide.session import scratch_path

VERSION_PREFIX = "v-"
SUCCESS_MARKER = "_SUCCESS"
# Versions of a table kept by day; the schema file, written last, marks a finished one.
DAY_VERSION_PREFIX = "stored_version="
SCHEMA_FILE = "_TABLE_SCHEMA"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _stamp() -> str:
    """Sorts by time; unique among writers."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of tables with versioned, all-or-nothing replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        fs, p = _hadoop_path(self.spark, f"{self.root}/{name}")
        if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
            return []
        found = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(VERSION_PREFIX):
                if fs.exists(child.suffix("/" + SUCCESS_MARKER)):
                    found.append(child.getName())
        return sorted(found)

    def location(self, name: str) -> str | None:
        """Folder or file holding the current version of ``name``, or None."""
        by_day = self._day_versions(name)
        if by_day:
            return f"{self.root}/{name}/{by_day[-1]}"
        versions = self._versions(name)
        if versions:
            return f"{self.root}/{name}/{versions[-1]}"
        for candidate in (f"{self.root}/{name}.parquet", f"{self.root}/{name}"):
            if path_exists(self.spark, candidate):
                return candidate
        return None

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame:
        loc = self.location(name)
        if loc is None:
            raise FileNotFoundError(f"table {name!r} not found under {self.root}")
        return self._read_days(name) if self.is_by_day(name) else self.spark.read.parquet(loc)

    def _day_versions(self, name: str) -> list[str]:
        """Finished versions of a table kept by day, oldest first."""
        return sorted(p.getParent().getName() for p in self._glob(f"{name}/{DAY_VERSION_PREFIX}*/{SCHEMA_FILE}"))

    def _glob(self, pattern: str) -> list:
        fs, p = _hadoop_path(self.spark, f"{self.root}/{pattern}")
        return [status.getPath() for status in fs.globStatus(p) or []]

    def is_by_day(self, name: str) -> bool:
        """True when each day of ``name`` is read from the newest version that holds it."""
        return bool(self._day_versions(name))

    def _read_days(self, name: str) -> DataFrame:
        finished = self._day_versions(name)
        newest: dict[str, str] = {}
        for day in sorted(self._glob(f"{name}/{DAY_VERSION_PREFIX}*/date=*"), key=lambda p: p.getParent().getName()):
            if day.getParent().getName() in finished:
                newest[day.getName()] = day.toString()
        schema = self._stored_schema(f"{self.root}/{name}/{finished[-1]}")
        if not newest:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*newest.values()).select(*schema.names)

    def _stored_schema(self, version: str) -> T.StructType:
        fs, p = _hadoop_path(self.spark, f"{version}/{SCHEMA_FILE}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return T.StructType.fromJson(json.loads(text))

    def replace_days(self, name: str, rows: DataFrame, emptied: Sequence = ()) -> str:
        """Write ``rows`` as the new content of every day they cover; other days stay as they are.

        Days in ``emptied`` that no row falls on hold nothing from then on.
        ``rows`` must hold every row of each day they touch; the first call
        for a table that isn't kept by day yet must hold the whole table.
        Columns of the stored table that ``rows`` lack are null in the new
        days.  The version counts once its schema file is there, so a run
        stopped at any point leaves all days readable as they were.
        """
        if self.is_by_day(name):
            for field in self.read(name).schema:
                if field.name not in rows.columns:
                    rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
        path = f"{self.root}/{name}/{DAY_VERSION_PREFIX}{_stamp()}"
        rows.write.mode("errorifexists").partitionBy("date").parquet(path)
        for day in emptied:
            fs, folder = _hadoop_path(self.spark, f"{path}/date={day}")
            fs.mkdirs(folder)
        fs, unfinished = _hadoop_path(self.spark, f"{path}/{SCHEMA_FILE}.unfinished")
        out = fs.create(unfinished, False)
        out.write(bytearray(rows.schema.json(), "utf-8"))
        out.close()
        fs.rename(unfinished, _hadoop_path(self.spark, f"{path}/{SCHEMA_FILE}")[1])
        return path

    def append(self, name: str, df: DataFrame) -> str:
        """Add ``df``'s rows to an append-only table kept as one folder.

        Each append is one Spark job whose files become visible together at
        job commit, so a failed append adds nothing.
        """
        path = f"{self.root}/{name}"
        df.write.mode("append").parquet(path)
        return path

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the new current version of ``name`` and return its folder."""
        if self.is_by_day(name):
            raise ValueError(f"table {name!r} is kept by day; write it with replace_days")
        path = f"{self.root}/{name}/{VERSION_PREFIX}{_stamp()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def read_source(spark: SparkSession, fmt: str = "parquet", path: str | None = None, schema=None, **options) -> DataFrame:
    """Read any Spark source (``format``, optional schema, options), for tables kept outside a store.

    The loaders take the result as it is, so a key-value store exposed
    through a Spark connector can feed the same jobs.  Formats that carry no
    types, such as JSON or CSV, take the declared schema.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the store at ``base_dir``."""
    return TableStore(spark, base_dir).read(name)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage (a lost executor cannot force a recomputation of
    what came before) and gives the planner the exact size of the result.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Written size up to which a derived table is broadcast when the session sets no threshold.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


_SIZE_UNITS = {"": 0, "k": 1, "m": 2, "g": 3, "t": 4, "p": 5}


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (``spark.sql.autoBroadcastJoinThreshold``, such as ``10MB``)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    size = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", str(raw).strip().lower())
    if size is None:
        return DEFAULT_BROADCAST_BYTES
    return max(0, int(size[1]) * 1024 ** _SIZE_UNITS[size[2]])


def written_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def small_side(spark: SparkSession, df: DataFrame, name: str, max_rows: int, max_bytes: int | None = None) -> DataFrame:
    """Materialize a derived table and mark it for broadcast if it is proven small.

    The rows are counted while they are written and the written size is read
    back; only when both are within bounds (``max_bytes`` defaults to the
    session's broadcast threshold) is the table marked for broadcast.
    Otherwise it is returned unmarked and the planner joins by shuffle, with
    adaptive execution splitting skewed partitions.
    """
    path = scratch_path(spark, name)
    seen = Observation(f"{name}_rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    m = spark.read.parquet(path)
    limit = broadcast_limit_bytes(spark) if max_bytes is None else max_bytes
    small = seen.get["rows"] <= max_rows and written_bytes(spark, path) <= limit
    return F.broadcast(m) if small else m
