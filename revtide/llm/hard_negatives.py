"""Hard negatives: rows of another label that an anchor scores almost as high as rows of its own.

Anchors stand in a minimum spanning tree.  If ``c`` is a candidate, ``p`` an
anchor and ``a`` a child of it, then the scores ``a.c`` and ``p.c`` differ by
at most ``|a - p| * |c|``.  So a task walks the tree from its root, carries
bounds of each candidate's score along its edges, and computes only the scores
whose bounds reach into the window that the anchor asks for.

Anchors and candidates meet in blocks of bounded size, whatever the data: each
block of anchors is compared with each slice of the candidates by one task,
which returns its best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.llm.common import read
from revtide.llm.vectors import finite_vectors, matrix
from revtide.sources.tables import materialize

STEPS = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these hundredths of the positive.
LEAST, MOST = 30, 90
# Anchors of one block and candidates of one slice.
BLOCK, SLICE = 4096, 8192
# Whole numbers up to here are exact as doubles.
EXACT = 2.0**53


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree of the rows of ``x``: the order of a walk, and each row's parent and distance to it.

    Parents come before their children, and of a row's branches the largest
    comes last, so that a walk has few rows open at once.  The root has parent -1.
    """
    n, squares = len(x), np.einsum("ij,ij->i", x, x)
    parent, distance = np.full(n, -1), np.full(n, np.inf)
    added, outside, k = [0], np.ones(n, bool), 0
    outside[0] = False
    while len(added) < n:
        to_new = squares + squares[k] - 2 * (x @ x[k])
        nearer = outside & (to_new < distance)
        distance[nearer], parent[nearer] = to_new[nearer], k
        k = int(np.argmin(np.where(outside, distance, np.inf)))
        outside[k] = False
        added.append(k)
    sizes, children = np.ones(n, np.int64), [[] for _ in range(n)]
    for k in reversed(added[1:]):
        sizes[parent[k]] += sizes[k]
        children[parent[k]].append(k)
    order, waiting = [], [0] if n else []
    while waiting:
        k = waiting.pop()
        order.append(k)
        waiting += sorted(children[k], key=lambda c: -sizes[c])
    lengths = np.array([np.linalg.norm(x[k] - x[parent[k]]) if parent[k] >= 0 else 0.0 for k in range(n)])
    return np.array(order, np.int64), parent, lengths


def _planted(batch: pa.Table) -> pa.Table:
    """A block of anchors in the order of their tree, with ``parent`` (its place in that order) and ``distance``."""
    x = matrix(batch["x"]).astype(np.float64)
    order, parent, distance = spanning_tree(x)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    parents = np.where(parent[order] >= 0, place[parent[order]], -1)
    columns = {"place": np.arange(len(order)), "parent": parents, "distance": distance[order]}
    batch = batch.take(pa.array(order))
    for name, values in columns.items():
        batch = batch.append_column(name, pa.array(values))
    return batch


def scores_in_windows(
    anchors: np.ndarray, parent: np.ndarray, distance: np.ndarray, low: np.ndarray, high: np.ndarray, x: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor: the rows of ``x`` that score from ``low`` to ``high`` with it, and their exact scores.

    Anchors are in the order of a tree walk.  Scores are whole numbers; they
    come from doubles where those are exact, and from 64-bit integers otherwise.
    """
    norms = np.sqrt(np.square(x.astype(np.float64)).sum(axis=1))
    longest = np.sqrt(np.square(anchors.astype(np.float64)).sum(axis=1).max(initial=0))
    exact = norms.max(initial=0) * longest < EXACT
    kind = np.float64 if exact else np.int64
    a, c = anchors.astype(kind), x.astype(kind)
    last_child = np.full(len(a), -1)
    last_child[parent[parent >= 0]] = np.flatnonzero(parent >= 0)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for k in range(len(a)):
        if parent[k] < 0:
            least, greatest, close = None, None, np.arange(len(c))
        else:
            # A little wider than the distance, for the rounding of norms and products.
            reach = distance[k] * norms * (1 + 1e-9) + (1e-9 * norms * longest if exact else 1e-3 * norms * longest)
            above = bounds[parent[k]]
            least, greatest = above[0] - reach, above[1] + reach
            close = np.flatnonzero((greatest >= low[k]) & (least <= high[k]))
        # Where most are left, one product is faster than picking them out first.
        found = (c @ a[k])[close] if 2 * len(close) > len(c) else c[close] @ a[k]
        if last_child[k] >= 0:
            if least is None:
                least, greatest = np.empty(len(c)), np.empty(len(c))
            least[close] = greatest[close] = found
            bounds[k] = least, greatest
        if parent[k] >= 0 and last_child[parent[k]] == k:
            del bounds[parent[k]]
        inside = (found >= low[k]) & (found <= high[k])
        yield k, close[inside], found[inside].astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    if len(scores) > 4 * most:
        floor = np.partition(scores, len(scores) - most)[len(scores) - most]
        some = np.flatnonzero(scores >= floor)
        return some[np.lexsort((ids[some], -scores[some]))[:most]]
    return np.lexsort((ids, -scores))[:most]


def _block_columns(anchors: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    anchors = anchors.sort_by("place")
    return anchors, matrix(anchors["x"]), *(anchors[c].to_numpy() for c in ("parent", "distance", "label"))


def _positives(most: int):
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            anchors, a, parent, distance, label = _block_columns(anchors)
            x, ids, labels = matrix(rows["x"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            own, low = anchors["vec_id"].to_numpy(), anchors["floor"].to_numpy()
            for k, at, scores in scores_in_windows(a, parent, distance, low, np.full(len(a), np.inf), x):
                same = (labels[at] == label[k]) & (ids[at] != own[k])
                at, scores = at[same], scores[same]
                best = _best(scores, ids[at], most)
                out += [(own[k], ids[at[b]], scores[b]) for b in best]
        return _rows(out, ("anchor_id", "positive_id", "positive_score"))

    return found


def _negatives(most: int):
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            anchors, a, parent, distance, label = _block_columns(anchors)
            x, ids, labels = matrix(rows["x"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            own, positives = anchors["vec_id"].to_numpy(), anchors["positives"].to_pylist()
            windows = [[(-(-LEAST * p["score"] // 100), MOST * p["score"] // 100) for p in found] for found in positives]
            low = np.array([min((w[0] for w in found), default=np.inf) for found in windows])
            high = np.array([max((w[1] for w in found), default=-np.inf) for found in windows])
            for k, at, scores in scores_in_windows(a, parent, distance, low, high, x):
                other = labels[at] != label[k]
                at, scores = at[other], scores[other]
                for positive, (least, greatest) in zip(positives[k], windows[k]):
                    fits = np.flatnonzero((scores >= least) & (scores <= greatest))
                    best = fits[_best(scores[fits], ids[at[fits]], most)]
                    out += [(own[k], positive["id"], positive["score"], ids[at[b]], scores[b]) for b in best]
        return _rows(out, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return found


def _rows(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.table({name: pa.array(np.ascontiguousarray(c)) for name, c in zip(names, columns)})


def _with_floors(most: int):
    """A block of anchors with ``floor``: the score that its ``most``-th positive reaches at least.

    That is the ``most``-th best among the other anchors of the block, if it has so many of the label.
    """

    def found(block: pa.Table) -> pa.Table:
        block = _planted(block)
        x, label = matrix(block["x"]), block["label"].to_numpy()
        norms = np.square(x.astype(np.float64)).sum(axis=1)
        x = x.astype(np.float64 if norms.max(initial=0) < EXACT else np.int64)
        floors = np.full(len(x), -np.inf)
        for own in np.unique(label):
            same = np.flatnonzero(label == own)
            if len(same) <= most:
                continue
            for k in same:
                scores = (x[same] @ x[k])[same != k]
                floors[k] = np.partition(scores, len(scores) - most)[len(scores) - most]
        return block.append_column("floor", pa.array(floors))

    return found


def _top(rows: DataFrame, by: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    """The ``most`` best of each group with their ``rank``; tasks drop what can't be among them before the shuffle."""
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _meet(anchors: DataFrame, rows: DataFrame, blocks: int, slices: int, found, schema: str) -> DataFrame:
    """``found`` of each block of anchors with each slice of the candidates of the same length."""
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    keys = ["size", "block", "slice"]
    left = anchors.select("*", every_slice).groupBy(*keys)
    right = rows.select("size", "vec_id", "label", "x", "slice", every_block).groupBy(*keys)
    return left.cogroup(right).applyInArrow(found, schema)


def mine_hard_negatives(
    spark: SparkSession, embeddings: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """For each anchor and positive the best ``negatives`` of other labels, ranked from 1.

    ``embeddings`` has ``vec_id, embedding, label``.  Components count as
    ``floor(256 * c)``; a score is the inner product with the anchor, and of
    equal scores the smaller id comes first.  Anchors are the rows whose id
    ``every`` divides; their positives are the ``positives`` best other rows of
    their label, and a negative scores from 30 to 90 hundredths of the positive.

    Rows without an id or a label, or whose vector is null, empty, or holds
    null or non-finite components, take no part.  Of rows that repeat an id,
    the one with the least label and vector does.  Vectors of different lengths
    never meet.  Other columns are ignored.  An anchor without a positive, or a
    positive without a negative, gives no row.
    """
    rows = embeddings.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null")
    rows = finite_vectors(rows, lambda c: F.floor(F.lit(STEPS) * c))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "size", "x")).alias("r"))
    rows = materialize(spark, rows.select("vec_id", "r.*"), "candidates")
    is_anchor = F.col("vec_id") % every == 0
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    blocks, slices = max(1, -(-n_anchors // BLOCK)), max(1, -(-n // SLICE))
    dealt = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    rows = rows.withColumn("slice", dealt(slices, "slice"))

    planted = rows.where(is_anchor).select("size", dealt(blocks, "block").alias("block"), "vec_id", "label", "x")
    schema = "size int, block int, vec_id long, label long, x array<long>, place long, parent long, distance double"
    planted = planted.groupBy("size", "block").applyInArrow(_with_floors(positives), f"{schema}, floor double")
    planted = materialize(spark, planted, "anchor-trees")

    best = _meet(planted, rows, blocks, slices, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _top(best, ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    wanting = planted.drop("floor").join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
    empty = F.array().cast("array<struct<id:bigint,score:bigint>>")
    wanting = materialize(spark, wanting.withColumn("positives", F.coalesce("positives", empty)), "anchor-positives")

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    mined = _meet(wanting, rows, blocks, slices, _negatives(negatives), ", ".join(f"{c} long" for c in names))
    mined = _top(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every 100th vector of ``embeddings``.

    The label of every seventh row moves on by one, modulo 10: a share of
    wrong labels, as real ones have, which the mining must bear.
    """
    rows = read(spark, base_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(spark, rows.withColumn("label", label))
