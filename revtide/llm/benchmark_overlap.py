"""Benchmark passages inside training documents, by a prefix-filtered join.

Every window of an item (ten consecutive words, or the whole of a shorter
item) must occur whole, so a single one of its shingles is a necessary
prefix: the rarest over all documents.  Documents are joined with the windows
on those shingles only; a match gives the place where the window would have
to lie, which the document's length and its words then confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.common import join_rows, keyed, read
from revtide.llm.textblocks import ALPHANUMERIC, LOWER, SubstringHasher, blocks, mix, words
from revtide.sources.tables import materialize

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 22


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _word_hashes(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Blocks of a batch: its documents' hashed words (lower case, letters and digits)."""
    for block in blocks(batch["text"]):
        found = words(block, ALPHANUMERIC)
        yield block, found, SubstringHasher(LOWER[block.data])(found.start, found.end)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on (shorter at the end)."""
    out = np.full(len(hashes), size, np.uint64)
    for k in range(min(size, len(hashes))):
        out[: len(hashes) - k] = mix(out[: len(hashes) - k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:])
    return out


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each item with its shingles and their offsets in it."""
    for batch in batches:
        for block, found, hashes in _word_hashes(batch):
            for row in np.flatnonzero(found.counts):
                own = hashes[found.first[row] : found.first[row + 1]]
                size = min(WINDOW, len(own))
                length = min(SHINGLE, size)
                whole, parts = _runs(own, size), _runs(own, length)
                n, inner = len(own) - size + 1, size - length + 1
                at, offset = np.repeat(np.arange(n), inner), np.tile(np.arange(inner), n)
                item = pa.array([batch["item_id"][block.first + row].as_py()] * len(at), pa.string())
                columns = [item, pa.array(np.full(len(at), size)), _signed(whole[at]), pa.array(offset), _signed(parts[at + offset])]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "size", "window", "offset", "shingle"])


def _matches(hashes: np.ndarray, last: np.ndarray, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles for windows of ``size`` words, and the places where the filter ``wanted`` may hold them."""
    length = min(SHINGLE, size)
    runs = _runs(hashes, length)
    return runs, np.flatnonzero(wanted[(runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] & (np.arange(len(runs)) + length <= last))


def _counted(filters: dict[int, np.ndarray]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, hashes in _word_hashes(batch):
                for size, wanted in filters.items():
                    runs, at = _matches(hashes, np.repeat(found.first[1:], found.counts), size, wanted)
                    shingle, counts = np.unique(runs[at], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(shingle), size)), _signed(shingle), pa.array(counts)], ["size", "shingle", "n"]
                    )

    return rows


def _places(filters: dict[int, np.ndarray]):
    """One row with the word count of each document, and one for each place of a wanted shingle.

    ``windows[offset]`` is the hash of the window that has the shingle at that
    offset, or null where the window would leave the document.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "n_words", "size", "shingle", "place", "windows"]
        for batch in batches:
            for block, found, hashes in _word_hashes(batch):
                ids = [batch[name].slice(block.first, block.rows) for name in ("doc_id", "text_key")]
                none = [pa.nulls(block.rows, kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(found.counts), *none], names)
                last = np.repeat(found.first[1:], found.counts)
                for size, wanted in filters.items():
                    runs, at = _matches(hashes, last, size, wanted)
                    row, inner = found.row[at], size - min(SHINGLE, size) + 1
                    start = at[:, None] - np.arange(inner)
                    outside = (start < found.first[row][:, None]) | (start + size > last[at][:, None])
                    windows = pa.array(_runs(hashes, size)[np.maximum(start, 0)].view(np.int64).ravel(), mask=outside.ravel())
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(column.take(pa.array(row)) for column in ids),
                            pa.nulls(len(at), pa.int64()),
                            pa.array(np.full(len(at), size)),
                            _signed(runs[at]),
                            pa.array(at - found.first[row]),
                            pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * inner, windows),
                        ],
                        names,
                    )

    return rows


def _filters(shingles: DataFrame) -> dict[int, np.ndarray]:
    """For each window size a bitmap of its shingles' leading bits: 4 MB each, whatever the number of items."""
    slot = F.shiftrightunsigned("shingle", 64 - FILTER_BITS).cast("int")
    slots = shingles.select("size", slot.alias("slot")).distinct().toPandas()
    filters = {}
    for size, own in slots.groupby("size"):
        filters[int(size)] = np.zeros(1 << FILTER_BITS, bool)
        filters[int(size)][own["slot"].to_numpy()] = True
    return filters


def benchmark_overlap(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of ``docs`` (``doc_id, text``) inside windows of ``items`` (``item_id, text``).

    Returns per input row ``doc_id, text_key, n_words, n_hit, item_ids`` (sorted
    strings).  Words are runs of letters and digits without the case of A-Z.
    Null and empty texts have no words and no windows; the windows of an item
    without an ``item_id`` count as hits and name no item; equal items are all
    named.  Other columns are ignored.
    """
    docs = keyed(docs)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = items.mapInArrow(_item_windows, "item_id string, size long, window long, offset long, shingle long")
    windows = materialize(spark, windows, "item-windows")
    key = ["size", "window"]
    counts = docs.select("text").mapInArrow(_counted(_filters(windows)), "size long, shingle long, n long")
    counts = counts.groupBy("size", "shingle").agg(F.sum("n").alias("n"))
    # The rarest shingle of each window; one that no document holds rules the window out.
    rarest = windows.drop("item_id").distinct().join(counts, ["size", "shingle"], "left").groupBy(*key)
    rarest = rarest.agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("least"))
    prefix = rarest.where("least.n > 0").select(*key, "least.shingle", "least.offset")
    prefix = materialize(spark, prefix, "item-prefixes")

    schema = "doc_id long, text_key long, n_words long, size long, shingle long, place long, windows array<long>"
    places = materialize(spark, docs.mapInArrow(_places(_filters(prefix)), schema), "shingle-places")
    row = ["doc_id", "text_key"]
    found = places.where("shingle is not null").join(prefix, ["size", "shingle"])
    found = found.where(F.get("windows", F.col("offset").cast("int")) == F.col("window"))
    found = materialize(spark, found.select(*row, *key, (F.col("place") - F.col("offset")).alias("start")), "window-hits")
    spans = F.transform(F.collect_set(F.struct("start", "size")), lambda s: F.sequence(s.start, s.start + s["size"] - 1))
    hits = found.groupBy(*row).agg(F.size(F.array_distinct(F.flatten(spans))).cast("long").alias("n_hit"))
    named = found.select(*row, *key).distinct().join(windows.select("item_id", *key).distinct(), key)
    named = named.groupBy(*row).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    out = places.where("n_words is not null").select(*row, "n_words")
    for part in (hits, named):
        out = join_rows(out, part)
    return out.select(
        *row, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of ``documents``: its words inside passages of ``benchmark`` and a digest of the items found."""
    found = benchmark_overlap(spark, read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
