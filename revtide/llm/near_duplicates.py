"""Near-duplicate documents from an LSH forest of MinHash signatures.

Texts with equal shingle sets are one class.  Classes stand in several sorted
orders, each by another permutation of their MinHash values, so similar ones
share long prefixes and stand close together: neighbours that share at least
``DEPTH`` values, and whose sketches agree well enough, are candidates.  The
order reaches deeper than that, so in a crowded region the neighbours are
those with the longest common prefix.  Candidates only decide which classes
are compared at all; links are confirmed on the full sets, all against all
within a group of connected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.common import join_rows, keyed, read
from revtide.llm.components import connected_components
from revtide.llm.textblocks import ASCII_SPACE, LOWER, Block, SubstringHasher, blocks, mix, shingles, words
from revtide.sources.tables import materialize

SHINGLE = 5
TREES, DEPTH, DEEPER = 24, 4, 8
VALUES = TREES * DEPTH
NEIGHBOURS = 3
# Classes and shingles that one task compares all against all; larger groups are cut into pairs of blocks.
BLOCK_CLASSES, BLOCK_SHINGLES = 1500, 2_000_000
COLUMNS = 4096

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's documents, in document order, and the size of each set."""
    data = LOWER[block.data]
    found = words(block, ~ASCII_SPACE)
    hashes, at = shingles(SubstringHasher(data)(found.start, found.end), found.counts, SHINGLE)
    row = found.row[at]
    first = np.sort(np.unique(mix(hashes + mix(row.astype(np.uint64))), return_index=True)[1])
    return hashes[first], np.bincount(row[first], minlength=block.rows)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size and 128-bit hash of its shingle set, and its MinHash values as bytes."""
    for batch in batches:
        for block in blocks(batch["text"]):
            hashes, sizes = shingle_sets(block)
            some = np.flatnonzero(sizes)
            start = (np.cumsum(sizes) - sizes)[some]
            sums, least = np.zeros((2, block.rows), np.uint64), np.zeros((block.rows, VALUES), ">u4")
            if len(some):
                for k, salt in enumerate((1, 2)):
                    sums[k, some] = np.add.reduceat(mix(hashes + np.uint64(salt)), start)
                for k, multiplier in enumerate(_MULTIPLIERS):
                    least[some, k] = np.minimum.reduceat(((hashes * multiplier) >> np.uint64(32)).astype(np.uint32), start)
            ids = [batch[name].slice(block.first, block.rows) for name in ("doc_id", "text_key")]
            values = pa.array([row.tobytes() for row in least], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), values],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "signature"],
            )


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and tree: its shared prefix, the values below it, and a sketch of one bit a value."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), ">u4").reshape(-1, VALUES).astype(np.uint64)
        bits = np.packbits((mix(values) & np.uint64(1)).astype(np.uint8), axis=1)
        sketch = np.concatenate([bits, np.zeros((len(bits), 16 - bits.shape[1]), np.uint8)], axis=1).view(np.int64)
        for tree in range(TREES):
            prefix = np.full(len(values), tree, np.uint64)
            for k in range(DEPTH):
                prefix = mix(prefix * np.uint64(0x9E3779B97F4A7C15) + values[:, tree * DEPTH + k])
            deeper = np.zeros(len(values), np.uint64)
            for k in range(DEEPER):
                deeper = deeper << np.uint64(8) | (mix(values[:, (tree * DEPTH + DEPTH + k) % VALUES]) & np.uint64(255))
            columns = [prefix.view(np.int64), deeper.view(np.int64), np.ascontiguousarray(sketch[:, 0]), np.ascontiguousarray(sketch[:, 1])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch["doc_id"]], FOREST)


FOREST = ["prefix", "deeper", "sketch_a", "sketch_b", "a"]
FOREST_SCHEMA = ", ".join(f"{c} long" for c in FOREST)


def _neighbours(least_agreement: float, edges: bool):
    """Candidate pairs ``a, b`` among rows that arrive in forest order.

    With ``edges`` the first and last rows of a partition are returned too
    (``b`` null): their neighbours may stand in the next partition.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, began = np.zeros((0, len(FOREST)), np.int64), False
        for batch in batches:
            new = np.stack([batch[c].to_numpy() for c in FOREST], axis=1)
            table = np.concatenate([held, new])
            pairs = []
            for gap in range(1, NEIGHBOURS + 1):
                first = np.arange(max(0, len(held) - gap), max(0, len(table) - gap))
                first = first[table[first, 0] == table[first + gap, 0]]
                # Unsigned: of a negative number, the bits of its absolute value would be counted.
                differ = np.bitwise_count((table[first, 2:4] ^ table[first + gap, 2:4]).view(np.uint64)).sum(axis=1)
                first = first[differ <= (1 - least_agreement) * VALUES]
                pairs.append(np.stack([table[first, 4], table[first + gap, 4]]))
            a, b = np.concatenate(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(a), pa.int64()) for _ in FOREST[:4]), pa.array(a), pa.array(b)], [*FOREST, "b"])
            if edges and not began and len(new):
                yield _edge(new[:NEIGHBOURS])
                began = True
            held = table[-NEIGHBOURS:]
        if edges:
            yield _edge(held)

    return rows


def _edge(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, np.ascontiguousarray(rows.T)), pa.nulls(len(rows), pa.int64())], [*FOREST, "b"])


def candidate_pairs(spark: SparkSession, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of classes that are neighbours in some tree and may be ``similarity`` alike."""
    agreement = (1 + similarity) / 2
    # Five standard deviations below what sets of that similarity agree in.
    agreement -= 5 * (agreement * (1 - agreement) / VALUES) ** 0.5
    order = FOREST[:2] + ["a"]
    forest = classes.select("doc_id", "signature").mapInArrow(_forest, FOREST_SCHEMA)
    forest = forest.repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(spark, forest.mapInArrow(_neighbours(agreement, True), f"{FOREST_SCHEMA}, b long"), "forest-neighbours")
    # A few rows for each partition, whatever the number of documents.
    seams = found.where("b is null").select(*FOREST).distinct().coalesce(1).sortWithinPartitions(*order)
    seams = seams.mapInArrow(_neighbours(agreement, False), f"{FOREST_SCHEMA}, b long")
    return found.where("b is not null").select("a", "b").unionByName(seams.select("a", "b")).distinct()


def linked_roots(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others.

    Sets are linked if their intersection is at least ``similarity`` of their
    union.  Shared hashes are counted by matrix products over slices of columns.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        at = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[at], column[at] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes - common
    # In whole hundredths, so that a pair just at the threshold counts.
    linked = 100 * common >= round(100 * similarity) * union
    roots = np.full(len(sets), -1)
    for k in range(len(sets)):
        reached = np.zeros(len(sets), bool)
        fresh = np.arange(len(sets)) == k
        while roots[k] < 0 and fresh.any():
            reached |= fresh
            fresh = linked[fresh].any(axis=0) & ~reached
        roots[reached] = k
    return roots


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            hashes, sizes = shingle_sets(block)
            ends = np.cumsum(sizes)
            own = [batch[name].slice(block.first, block.rows) for name in ("doc_id", "root")]
            sets = pa.array([np.sort(hashes[e - n : e]).tobytes() for n, e in zip(sizes, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([*own, pa.array(sizes), sets], ["doc_id", "root", "n", "shingles"])


def _confirmed(similarity: float):
    """Links from each class to the first of its component, for rows that arrive by group."""

    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        roots = linked_roots(sets, similarity)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(ids, pa.int64()).take(pa.array(roots))], ["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            for own, doc, data in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "shingles"))):
                if own != group and ids:
                    yield links(ids, sets)
                    ids, sets = [], []
                group = own
                ids.append(doc)
                sets.append(np.frombuffer(data, np.uint64))
        if ids:
            yield links(ids, sets)

    return rows


def _in_parts(sets: DataFrame) -> DataFrame:
    """``part`` for the rows of each group: the group itself, or every pair of its blocks if it is large.

    Any two classes of a group meet in some part, and no part outgrows a task.
    """
    sizes = sets.groupBy("root").agg(F.count(F.lit(1)).alias("classes"), F.sum("n").alias("shingles_held"))
    blocks_of = F.greatest(F.ceil(F.col("classes") / BLOCK_CLASSES), F.ceil(F.col("shingles_held") / BLOCK_SHINGLES))
    rows = sets.join(sizes.select("root", blocks_of.cast("long").alias("blocks")), "root")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    rows = rows.select("root", "doc_id", "shingles", "blocks", own.alias("own"), other)
    # Two blocks meet once; a block alone is part of each of its pairs.
    rows = rows.where("blocks = 1 or own <> other")
    return rows.select(F.struct("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("key"), "doc_id", "shingles").select(
        F.xxhash64("key.root", "key.i", "key.j").alias("part"), "doc_id", "shingles"
    )


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups of near-duplicates in ``docs`` (``doc_id, text``): ``doc_id, text_key, n_shingles, component_id``.

    Documents are linked if their sets of five-word shingles (A-Z in lower
    case) have a Jaccard similarity of at least ``similarity``, in hundredths;
    a shorter text is one shingle.  ``component_id`` is the least ``doc_id``
    that links lead to.  Null texts and those without words are linked with
    nothing.  Rows that repeat a ``doc_id`` with other texts are linked by one
    of them; a row without a ``doc_id`` joins the group of an equal text, or
    none.  One row per input row; other columns are ignored.
    """
    schema = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, signature binary"
    signed = materialize(spark, keyed(docs).mapInArrow(_signatures, schema), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    least = F.min(F.struct("doc_id", "text_key", "signature")).alias("least")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(least).select(*same, "least.*")
    classes = materialize(spark, classes, "shingle-classes")
    groups = connected_components(spark, candidate_pairs(spark, classes, similarity))
    groups = groups.select(F.col("node").alias("doc_id"), "root").unionByName(groups.select(F.col("root").alias("doc_id"), "root").distinct())
    members = classes.join(groups, "doc_id").groupBy("doc_id").agg(F.min("text_key").alias("text_key"), F.min("root").alias("root"))
    sets = join_rows(keyed(docs), members, "inner").select("doc_id", "text", "root").dropDuplicates(["doc_id"])
    sets = materialize(spark, sets.mapInArrow(_sets, "doc_id long, root long, n long, shingles binary"), "shingle-sets")
    parts = _in_parts(sets).repartition("part").sortWithinPartitions("part", "doc_id")
    roots = connected_components(spark, parts.mapInArrow(_confirmed(similarity), "a long, b long"))
    classes = classes.select(*same, F.col("doc_id").alias("class_id")).join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
    out = signed.select("doc_id", "text_key", *same).join(classes, same, "left")
    return out.select("doc_id", "text_key", "n_shingles", F.coalesce("root", "class_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of ``documents``: its near-duplicate group at a similarity of 0.85, and whether it stays."""
    groups = near_duplicate_groups(spark, read(spark, base_dir, "documents"), 0.85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
