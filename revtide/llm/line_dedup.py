"""Removal of lines that many documents share.

The index of lines is a set of sorted runs in levels.  A batch of documents is
reduced to one entry per line key (how many documents hold it, which is the
last); entries that the runs already settle are anti-joined away and the rest
become a new run.  When a level is full its runs are merged into one run of
the next level, so a key is rewritten a logarithmic number of times and a
lookup reads few runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revtide.llm.common import WHITESPACE, keyed, lower_ascii, read, wide_hash
from revtide.session import scratch_path
from revtide.sources.tables import materialize

KEY = ["line_a", "line_b"]
BATCHES = 4


class LineRuns:
    """Levelled sorted runs of line keys: ``line_a, line_b, n_docs, last_doc``.

    ``settled`` is the number of documents from which a key counts as common;
    a key that the runs show as common needs no further entry unless a later
    document (a larger ``doc_id``) holds it.
    """

    def __init__(self, spark: SparkSession, settled: int, fan_in: int = 3):
        self.spark, self.settled, self.fan_in = spark, settled, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def entries(self) -> DataFrame | None:
        """One row per key over all runs, or None while there is no run."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs) if runs else None

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, entries: DataFrame) -> DataFrame:
        return materialize(self.spark, entries.sortWithinPartitions(*KEY), "line-run")

    def add(self, batch: DataFrame) -> None:
        """Add a batch of ``line_a, line_b, doc_id`` rows, each document and key once."""
        fresh = batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        known = self.entries()
        if known is not None:
            common = known.where(F.col("n_docs") >= self.settled).withColumnRenamed("last_doc", "known_last")
            fresh = fresh.join(
                common.select(*KEY, "known_last").hint("merge"),
                (fresh.line_a == common.line_a) & (fresh.line_b == common.line_b) & (F.col("last_doc") <= F.col("known_last")),
                "left_anti",
            )
        self.levels[0].append(self._write(fresh))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._merged(level)))
                level.clear()

    def common(self) -> DataFrame:
        """Keys found in at least ``settled`` documents, with the last document of each."""
        return self.entries().where(F.col("n_docs") >= self.settled).select(*KEY, "last_doc")


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, text_key, pos, line_a, line_b`` of each line whose key has at least ``min_chars`` characters."""
    lines = docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    key = lower_ascii(F.trim(F.col("line"), F.lit(WHITESPACE)))
    lines = lines.where(F.length("line") >= min_chars).select("doc_id", "text_key", "pos", key.alias("key"))
    return lines.where(F.length("key") >= min_chars).select(
        "doc_id", "text_key", "pos", *wide_hash(F.col("key"), "line")
    )


def _without_lines(carry: tuple[str, ...]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch["text"], batch["dropped"]):
                lines, gone = (text.as_py() or "").split("\n"), set(drop.as_py() or ())
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
                kept.append("\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text.as_py())
            columns = [pa.array(kept, batch["text"].type), *(batch[name] for name in carry)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["doc_id", "text", *carry, "n_lines", "n_dropped"],
            )

    return rows


def drop_common_lines(
    spark: SparkSession,
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = BATCHES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents share.

    Lines are compared without surrounding white space and without the case of
    A-Z; keys shorter than ``min_chars`` always stay.  The document with the
    largest ``doc_id`` keeps its copy.  Returns ``doc_id, text``, the columns
    ``carry``, ``n_lines`` and ``n_dropped``, one row per input row.  A null text stays null and counts as
    one empty line.  A document without a ``doc_id`` keeps all its lines and
    counts for no key; rows that repeat a ``doc_id`` count as one document.
    Other columns of ``docs`` are ignored.
    """
    docs = keyed(docs, *carry)
    rows = line_keys(docs.where(F.col("doc_id").isNotNull()), min_chars)
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
    path = scratch_path(spark, "line-keys")
    rows.write.partitionBy("batch").parquet(path)
    schema = "doc_id long, text_key long, pos int, line_a long, line_b long, batch int"
    rows = spark.read.schema(schema).parquet(path)
    runs = LineRuns(spark, min_docs)
    for k in range(batches):
        runs.add(rows.where(F.col("batch") == k).select("doc_id", *KEY).distinct())
    gone = rows.join(runs.common(), KEY).where(F.col("doc_id") != F.col("last_doc"))
    gone = gone.groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("dropped"))
    counts = [StructField(name, LongType()) for name in ("n_lines", "n_dropped")]
    schema = StructType([*docs.select("doc_id", "text", *carry).schema.fields, *counts])
    return docs.join(gone, ["doc_id", "text_key"], "left").mapInArrow(_without_lines(carry), schema)


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of ``documents``: lines, lines dropped, and the SHA-256 of what stays."""
    out = drop_common_lines(spark, read(spark, base_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
