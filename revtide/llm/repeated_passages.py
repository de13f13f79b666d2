"""Removal of passages that repeat anywhere in a corpus, by ranks of their bytes.

A passage of ``length`` bytes repeats if its text also starts at another
place.  Places are ranked by their next ``length`` bytes, so equal passages have
equal ranks; every place of a rank but the smallest has an earlier match.

No ranking of the whole corpus is needed.  Each passage holds an anchor,
the place in it with the least hash, and equal passages have equal anchors at
equal offsets.  So the places of passages are cut into stretches of one
anchor; only stretches whose anchor occurs again are compared, anchor by
anchor, and stretches that are copies as a whole are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.common import join_rows, keyed, read
from revtide.llm.textblocks import SubstringHasher, blocks
from revtide.sources.tables import materialize

LENGTH = 400
GRAM = 24
# An anchor with more distinct stretches than this is compared by hashes of single passages.
MAX_STRETCHES = 4096
BLOCK = 1 << 20

ROW = ["doc_id", "text_key"]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` successive values, from running minima over blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], onward[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passage starts that share an anchor: document, first start, number of starts, two hashes.

    The first hash is that of the anchor; the second that of all the bytes
    the run's passages cover.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    hasher, at = SubstringHasher(data), np.arange(len(data) - GRAM + 1)
    grams = hasher(at, at + GRAM)
    # Place breaks ties of the leading hash bits, so the leftmost least gram is taken.
    ranked = (grams & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    anchor = (sliding_least(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    inside = np.arange(len(anchor)) + length < bounds[doc + 1]  # a newline ends each text
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & inside)
    run = np.cumsum(new)
    counts = np.bincount(run[inside], minlength=run[-1] + 1)[run[first]]
    # The offset of the anchor is part of the content: equal bytes give equal offsets.
    return doc[first], first, counts, grams[anchor[first]], hasher(first, first + counts + length - 1)


def repeated_starts(data: np.ndarray, length: int, valid: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which ``valid`` places of ``data`` have their next ``length`` bytes in common with another valid place.

    Suffixes are ranked by doubling prefixes, capped at ``length`` bytes.
    With ``keep_first`` only places with an earlier match count.
    """
    out = np.zeros(len(data), bool)
    rank, size = np.zeros(len(data), np.int64), min(7, length)
    for k in range(min(size, len(data))):  # the first bytes as one number
        rank[: len(data) - k] |= data[k:].astype(np.int64) << (8 * (6 - k))
    while True:
        order = np.argsort(rank, kind="stable")
        rank[order] = np.cumsum(np.diff(rank[order], prepend=rank[order[:1]]) != 0)
        if size == length:
            break
        step = min(size, length - size)
        following = np.zeros(len(data), np.int64)
        following[: max(len(data) - step, 0)] = rank[step:] + 1
        rank, size = rank * (len(data) + 1) + following, size + step
    order = order[valid[order]]
    if not len(order):
        return out
    first = np.flatnonzero(np.diff(rank[order], prepend=-1) != 0)
    sizes = np.diff(np.append(first, len(order)))
    out[order] = np.repeat(sizes, sizes) > 1
    if keep_first:
        out[np.minimum.reduceat(order, first)] = False
    return out


def _stretch_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK):
                doc, first, counts, anchor, content = stretches(block.data, block.bounds, length)
                ids = [batch[name].take(pa.array(doc + block.first)) for name in ROW]
                columns = [pa.array(first - block.bounds[doc]), pa.array(counts), *(pa.array(h.view(np.int64)) for h in (anchor, content))]
                yield pa.RecordBatch.from_arrays([*ids, *columns], [*ROW, "start", "starts", "anchor", "content"])

    return rows


def _cut_out(length: int):
    """The bytes of wanted stretches, from each document and its list of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = batch["text"][k].as_py().encode()
                out = [w | {"bytes": data[w["start"] : w["start"] + w["starts"] + length - 1]} for w in batch["wanted"][k].as_py()]
                ids = [pa.repeat(batch[name][k], len(out)) for name in ROW]
                columns = [pa.array([w[c] for w in out], kind) for c, kind in CUT]
                yield pa.RecordBatch.from_arrays([*ids, *columns], [*ROW, *(c for c, _ in CUT)])

    return rows


CUT = [("start", pa.int64()), ("starts", pa.int64()), ("anchor", pa.int64()), ("copies", pa.int64()), ("hot", pa.bool_()), ("bytes", pa.binary())]


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs of True."""
    step = np.diff(np.concatenate(([0], marked.astype(np.int8), [0])))
    first = np.flatnonzero(step == 1)
    return first, np.flatnonzero(step == -1) - first


def _compared(length: int, keep_first: bool):
    """Repeated starts of stretches that arrive sorted by anchor, some anchors at a time."""

    def marked(rows: list[dict]) -> pa.RecordBatch:
        texts = [r["bytes"] for r in rows]
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        data = np.frombuffer(b"".join(texts), np.uint8)
        valid = np.zeros(len(data), bool)  # no passage runs from one stretch into the next
        for low, row in zip(bounds, rows):
            valid[low : low + row["starts"]] = True
        found = repeated_starts(data, length, valid, keep_first)
        out = []
        for low, row in zip(bounds, rows):
            for first, count in zip(*_runs(found[low : low + row["starts"]])):
                out.append({c: row[c] for c in ROW} | {"start": row["start"] + int(first), "starts": int(count)})
        return pa.RecordBatch.from_pylist(out, SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and all(row[c] == held[-1][c] for c in (*ROW, "start")):
                    continue  # a repeated input row
                if size > 4 * BLOCK and row["anchor"] != held[-1]["anchor"]:
                    yield marked(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield marked(held)

    return run


SPANS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("starts", pa.int64())])


def _single_passages(length: int):
    """Every passage of the given stretches by its hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, n = np.frombuffer(batch["bytes"][k].as_py(), np.uint8), batch["starts"][k].as_py()
                at = np.arange(n)
                same = [pa.repeat(batch[name][k], n) for name in (*ROW, "anchor", "copies")]
                passage = pa.array(SubstringHasher(data)(at, at + length).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(at + batch["start"][k].as_py()), passage], [*ROW, "anchor", "copies", "start", "passage"]
                )

    return rows


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Starts of passages of ``length`` bytes to remove: ``doc_id, text_key, start, starts`` (a run of starts).

    With ``keep_first`` the copy of a passage with the least ``doc_id`` and
    place stays; without, all copies count.
    """
    columns = "doc_id long, text_key long, start long, starts long"
    found = keyed(docs).mapInArrow(_stretch_rows(length), f"{columns}, anchor long, content long")
    found = materialize(spark, found, "passage-stretches")
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = materialize(spark, found.join(again, "anchor", "left_semi"), "repeated-stretches")

    first = F.min(F.struct("doc_id", "start", "text_key", "starts")).alias("first")
    distinct = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), first)
    distinct = materialize(spark, distinct, "distinct-stretches")
    copied = found.join(distinct.where("copies > 1"), ["anchor", "content"])
    if keep_first:
        copied = copied.where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))))
    marks = [copied.select(*ROW, "start", "starts")]

    sizes = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    wanted = distinct.join(sizes, "anchor").select("first.*", "anchor", "copies", (F.col("n") > MAX_STRETCHES).alias("hot"))
    wanted = wanted.groupBy(*ROW).agg(F.collect_list(F.struct("start", "starts", "anchor", "copies", "hot")).alias("wanted"))
    schema = f"{columns}, anchor long, copies long, hot boolean, bytes binary"
    cut = join_rows(keyed(docs), wanted, "inner").mapInArrow(_cut_out(length), schema)
    cut = materialize(spark, cut, "stretch-bytes")
    order = ["anchor", "doc_id", "start"]
    marks.append(
        cut.where("not hot").repartition("anchor").sortWithinPartitions(*order).mapInArrow(_compared(length, keep_first), columns)
    )
    # A passage at the edge of a very common text: its many contexts go to many tasks.
    single = cut.where("hot").dropDuplicates([*ROW, "start"])
    single = single.mapInArrow(_single_passages(length), "doc_id long, text_key long, anchor long, copies long, start long, passage long")
    twice = single.groupBy("anchor", "passage").agg(F.sum("copies").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    single = single.join(twice.where("n > 1"), ["anchor", "passage"])
    if keep_first:
        single = single.where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))))
    marks.append(single.select(*ROW, "start", F.lit(1).cast("long").alias("starts")))
    return marks[0].unionByName(marks[1]).unionByName(marks[2])


def remove_passages(spark: SparkSession, docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Every document without its repeated passages: ``doc_id, kept, n_bytes, n_removed, n_spans``.

    A byte goes if a passage to remove covers it; ``kept`` holds the remaining
    bytes, which may begin or end inside a character.  Null texts are empty,
    texts under ``length`` bytes stay, and matches never cross documents.
    Rows that repeat both ``doc_id`` and text are treated alike: all stay
    whole with ``keep_first``.  One row per input row; other columns are ignored.
    """
    spans = repeated_spans(spark, docs, length, keep_first).groupBy(*ROW)
    spans = spans.agg(F.collect_list(F.struct("start", "starts")).alias("spans"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["spans"]):
                data, found = (text.as_py() or "").encode(), found.as_py()
                if not found:
                    out.append((data, len(data), 0, 0))
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, [s["start"] for s in found], 1)
                np.add.at(edges, [s["start"] + s["starts"] + length - 1 for s in found], -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((kept, len(data), int(gone.sum()), len(_runs(gone)[0])))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return join_rows(keyed(docs), spans).mapInArrow(cleaned, schema)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of ``documents``: the bytes in passages of 400 bytes found elsewhere too, and a digest of the rest.

    ``repeated`` marks the documents that lose any.
    """
    out = remove_passages(spark, read(spark, base_dir, "documents"), keep_first=False)
    digest, repeated = F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_removed") > 0).alias("repeated")
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", digest, repeated)
