"""Toxicity scores from a recurrent network over all overlapping windows of a text.

Labels are known for whole documents only, so training starts with every
sampled window under its document's label and then drops the windows of toxic
documents in which the network finds nothing.  A document scores as its worst
window, scaled to a probability on the sampled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revtide.llm.common import read
from revtide.llm.gru import Network, Vocabulary, sigmoid, vocabulary
from revtide.llm.textblocks import ALPHANUMERIC, LOWER, Block, Words, blocks, words

WINDOW, STRIDE = 48, 36
THRESHOLD = 0.3
# Words in lower case, everything else a space.
PLAIN = np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8)
# Bounds of the training sample: documents of each label, and windows of each document.
SAMPLE_DOCS = 1200
SAMPLE_WINDOWS = 10
PASSES, BATCH, LEAST_STEPS = 4, 256, 180


def windows(found: Words, ids: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of all overlapping windows, one a column, and the document of each."""
    counts = np.where(found.counts > 0, 1 + np.maximum(0, -(-(found.counts - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(counts)), counts)
    start = found.first[row] + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    at = start + np.arange(WINDOW)[:, None]
    return np.where(at < found.first[row + 1], np.append(ids, pad)[np.minimum(at, len(ids))], pad), row


def _read(block: Block) -> tuple[Words, Vocabulary, np.ndarray, np.ndarray]:
    found = words(block, ALPHANUMERIC)
    known = vocabulary(np.concatenate(([np.uint8(32)], PLAIN[block.data])), found.start + 1, found.end + 1)
    # A run of one repeated word says no more than the word, so a window holds it once.
    fresh = np.ones(len(known.ids), bool)
    fresh[1:] = (known.ids[1:] != known.ids[:-1]) | (found.row[1:] != found.row[:-1])
    found = Words(found.start[fresh], found.end[fresh], found.row[fresh], np.bincount(found.row[fresh], minlength=block.rows))
    return found, known, *windows(found, known.ids[fresh], len(known.edges) - 1)


class ToxicityModel:
    """The trained network and the scale from its worst window to a probability."""

    def __init__(self, texts: list[str], docs: np.ndarray, labels: np.ndarray, share: float, seed: int = 1):
        """Train on windows ``texts`` of the documents ``docs`` with the documents' ``labels``.

        ``share`` is that of toxic documents among all labelled ones.
        """
        self.network, self.scale = Network(seed=seed), (1.0, 0.0)
        if not len(texts) or labels.min() == labels.max():
            self.network, self.scale = None, (0.0, -20.0 if not len(texts) or not labels.max() else 20.0)
            return
        rng = np.random.default_rng(seed)
        block = next(blocks(pa.array(texts, pa.large_string()), 1 << 40))
        _, known, ids, row = _read(block)
        docs, labels = docs[row], labels[row].astype(np.float32)
        weight = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)).astype(np.float32)
        taught = docs % 4 != 3  # the others set the scale
        passes = max(PASSES, -(-LEAST_STEPS * BATCH // len(docs)))

        def batches():
            use = taught
            for k in range(passes):
                if k >= passes // 3:
                    found = self.network.scores(known, ids)
                    best = np.full(docs.max() + 1, -np.inf)
                    np.maximum.at(best, docs, found)
                    use = taught & ((labels == 0) | (found > 0) | (found == best[docs]))
                order = rng.permutation(np.flatnonzero(use))
                for low in range(0, len(order), BATCH):
                    own = order[low : low + BATCH]
                    yield known, ids[:, own], labels[own], weight[own]

        self.network.fit(batches())
        best = np.full(docs.max() + 1, -np.inf)
        np.maximum.at(best, docs, self.network.scores(known, ids))
        truth = np.zeros(docs.max() + 1)
        truth[docs] = labels
        apart = np.unique(docs[~taught])
        apart = apart if len(set(truth[apart])) == 2 else np.unique(docs)
        self.scale = _calibrated(best[apart], truth[apart], share)

    def scores(self, block: Block) -> np.ndarray:
        """A score for each document of ``block``; 0 for those without words."""
        found, known, ids, row = _read(block)
        if self.network is None:
            return np.where(found.counts > 0, sigmoid(np.full(block.rows, self.scale[1])), 0.0)
        best = np.full(block.rows, -np.inf)
        np.maximum.at(best, row, self.network.scores(known, ids))
        return np.where(np.isfinite(best), sigmoid(self.scale[0] * best + self.scale[1]), 0.0)


def _calibrated(scores: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``labels``, toxic ones weighing ``share`` in all."""
    slope, offset = 1.0, 0.0
    weight = np.where(labels > 0, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9))
    x = np.clip(scores, -20, 20)
    for _ in range(2000):
        miss = weight * (sigmoid(slope * x + offset) - labels)
        slope, offset = max(slope - 0.02 * float((miss * x).mean()) - 0.0005 * (slope - 1), 0.05), offset - 0.05 * float(miss.mean())
    return slope, offset


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``SAMPLE_WINDOWS`` windows of each document, spread over the whole text by chance."""
    for batch in batches:
        for block in blocks(batch["text"]):
            found, plain = words(block, ALPHANUMERIC), PLAIN[block.data].tobytes()
            ids, row = windows(found, np.arange(len(found.start)), -1)
            doc = batch["doc_id"].slice(block.first, block.rows).to_numpy(zero_copy_only=False)
            out = []
            for k in range(block.rows):
                own = np.flatnonzero(row == k)
                chosen = np.random.default_rng(int(doc[k]) % (1 << 32)).permutation(own)[:SAMPLE_WINDOWS]
                for place in sorted(chosen):
                    at = ids[:, place][ids[:, place] >= 0]
                    text = plain[found.start[at[0]] : found.end[at[-1]]].decode()
                    out.append({"doc_id": doc[k], "place": int(place - own[0]), "text": text, "toxic": batch["toxic"][block.first + k].as_py()})
            yield pa.RecordBatch.from_pylist(out, SAMPLE)


SAMPLE = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("text", pa.string()), ("toxic", pa.int64())])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the ``labels`` (``doc_id, toxic``) of ``docs`` (``doc_id, text``).

    Learns from at most ``SAMPLE_DOCS`` documents of each label and
    ``SAMPLE_WINDOWS`` windows of each; rows without an id or label are passed
    over.  Without any label all texts score 0, and with one kind of label all
    score as that.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    parts = [labels.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for v in (0, 1)]
    # The sample has a fixed bound, whatever the size of the labels.
    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
    rows = sample.mapInArrow(_sampled_windows, "doc_id long, place long, text string, toxic long").toPandas()
    rows = rows.sort_values(["doc_id", "place", "text"])
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return ToxicityModel(rows["text"].tolist(), rows["doc_id"].factorize()[0], rows["toxic"].to_numpy(np.int64), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, text``, the columns ``carry`` and ``score`` for every whole text of ``docs``.

    Null texts and those without words score 0.
    """
    names = ["doc_id", "text", *carry]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                own = [batch[name].slice(block.first, block.rows) for name in names]
                yield pa.RecordBatch.from_arrays([*own, pa.array(model.scores(block).astype(float))], [*names, "score"])

    docs = docs.select(*names)
    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document of ``documents``, learnt from the labels that aren't held out."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
