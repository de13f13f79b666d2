"""Quality rules by divergence from language references.

A document is described by two histograms: how its characters fall into
classes, and how often it uses each of a language's most common words.  The
mean of these shares over all documents of a language is its reference.  A
document whose Jensen-Shannon distance to every reference is large is not
prose of a known language (symbol noise, shouting, tables, word lists).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.common import read
from revtide.llm.textblocks import ALPHANUMERIC, ASCII_SPACE, LOWER, Block, SubstringHasher, Words, blocks, mix, words
from revtide.sources.tables import materialize

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in that is was it for on as with be by he at are this which or from an but not have they were",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más pero sus le ha o este",
}
VOCABULARY = sorted({word for text in COMMON_WORDS.values() for word in text.split()})

# Classes of bytes; the continuation bytes of a character count nothing.
CLASSES = ("lower", "upper", "digit", "space", "newline", "sentence", "table", "symbol", "beyond ASCII")
_CLASS_OF = np.full(256, CLASSES.index("symbol"), np.int64)
for _name, _bytes in {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t", "newline": b"\n\r",
    "sentence": b".,;:'\"?()-", "table": b"|<>[]{}=_\\~^", "beyond ASCII": range(192, 256),
}.items():
    _CLASS_OF[list(_bytes)] = CLASSES.index(_name)
_CLASS_OF[128:192] = len(CLASSES)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CHARACTER = np.ones(256, bool)
CHARACTER[128:192] = False

MAX_CLASS_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.45
MIN_WORDS_FOR_CLASSES = 20
MIN_WORDS_FOR_COMMON = 50


def _hashes_of(vocabulary: list[str]) -> np.ndarray:
    data = [word.encode() for word in vocabulary]
    ends = np.cumsum([len(d) for d in data])
    return SubstringHasher(np.frombuffer(b"".join(data), np.uint8))(np.concatenate(([0], ends[:-1])), ends)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``edges``."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(total[edges])


def repeated_words(hashes: np.ndarray, found: Words, size: int = 3) -> np.ndarray:
    """Per document, the words inside windows of ``size`` words that it holds twice or more."""
    n = len(hashes)
    if n < size:
        return np.zeros(len(found.counts), np.int64)
    window = found.row[: n - size + 1].astype(np.uint64) + np.uint64(1)
    for k in range(size):
        window = mix(window * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n - size + 1 + k])
    at = np.flatnonzero(found.row[: n - size + 1] == found.row[size - 1 :])
    order = np.argsort(window[at], kind="stable")
    same = window[at][order][1:] == window[at][order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(n, bool)
    for k in range(size):
        inside[at[twice] + k] = True
    return _sums(inside, found.first)


def duplicate_lines(block: Block, found: Words, hasher: SubstringHasher) -> np.ndarray:
    """Per document, the lines with a word that equal an earlier line of it."""
    ends = np.flatnonzero(block.data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    used = np.diff(np.searchsorted(found.start, np.concatenate((starts, [len(block.data)])))) > 0
    row = np.searchsorted(block.bounds, starts[used], "right") - 1
    line = mix(hasher(starts[used], ends[used]) + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(line, return_index=True)[1]
    return np.bincount(row, minlength=block.rows) - np.bincount(row[first], minlength=block.rows)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def profile(block: Block) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The ``COUNTS`` of each document, and its histograms of character classes and common words."""
    hasher, found = SubstringHasher(block.data), words(block, ~ASCII_SPACE)
    characters = np.concatenate(([0], np.cumsum(CHARACTER[block.data])))
    chars = _sums(characters[found.end] - characters[found.start], found.first)
    hashes = hasher(found.start, found.end)
    counts = [
        found.counts, chars, _sums(SYMBOLS[block.data], block.bounds), duplicate_lines(block, found, hasher),
        repeated_words(hashes, found),
    ]
    row = np.repeat(np.arange(block.rows), np.diff(block.bounds))
    width = len(CLASSES) + 1
    classes = np.bincount(row * width + _CLASS_OF[block.data], minlength=block.rows * width).reshape(-1, width)[:, :-1]
    classes[:, CLASSES.index("newline")] -= 1  # the newline that ends each text of a block

    plain = words(block, ALPHANUMERIC)
    hashes = SubstringHasher(LOWER[block.data])(plain.start, plain.end)
    known = _hashes_of(VOCABULARY)
    order = np.argsort(known)
    place = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
    place = np.where(known[order][place] == hashes, order[place], len(known))
    width = len(known) + 1
    common = np.bincount(plain.row * width + place, minlength=block.rows * width).reshape(-1, width)
    return counts, classes, common


def distance(hists: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts to a reference of counts; empty rows: 1."""
    total = hists.sum(axis=1, keepdims=True)
    p, q = hists / np.maximum(total, 1), reference / (reference.sum() or 1)
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        ratio = np.where(x > 0, x, 1) / np.where(x > 0, middle, 1)
        return (np.where(x > 0, x, 0) * np.log2(ratio)).sum(axis=1)

    out = np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))
    return np.where(total[:, 0] > 0, out, 1.0)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel().astype(np.int32)))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            counts, classes, common = profile(block)
            ids = [batch[name].slice(block.first, block.rows) for name in ("doc_id", "lang")]
            columns = [*ids, *(pa.array(c.astype(np.int64)) for c in counts), _lists(classes), _lists(common)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *COUNTS, "classes", "common"])


def language_references(profiles: DataFrame, languages: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Summed shares over all documents of each of the ``languages``: one short row a language."""
    sizes = {"classes": len(CLASSES), "common": len(VOCABULARY) + 1}
    total = {name: F.aggregate(name, F.lit(0), lambda a, b: a + b).alias(f"{name}_total") for name in sizes}
    sums = [
        F.sum(F.col(name)[k] / F.greatest(F.col(f"{name}_total"), F.lit(1))).alias(f"{name}{k}")
        for name, size in sizes.items()
        for k in range(size)
    ]
    profiles = profiles.select("*", *total.values())
    rows = profiles.where(F.col("lang").isin(languages)).groupBy("lang").agg(*sums).collect()
    return {r["lang"]: tuple(np.array([r[f"{name}{k}"] for k in range(size)], float) for name, size in sizes.items()) for r in rows}


def distribution_quality(
    spark: SparkSession,
    docs: DataFrame,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Counts, distances and verdict for every whole text of ``docs`` (``doc_id, text, lang``).

    ``class_distance`` and ``word_distance`` are those to the nearest of the
    references, one for each language in ``COMMON_WORDS``.  A document whose
    ``lang`` names another language (or code) has no reference: it keeps its
    distances but only the base rules judge it.  One without ``lang`` is judged.
    ``base_failed`` marks texts of under 50 words or mostly repetition.  A text
    shorter than the minimum length of a histogram isn't judged by it.  Null
    and empty texts have no words and fail.  One row per input row.
    """
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", classes array<int>, common array<int>"
    profiles = materialize(spark, docs.select("doc_id", "text", "lang").mapInArrow(_profiles, schema), "quality-profiles")
    references = language_references(profiles, list(COMMON_WORDS))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n_words"].to_numpy()
            nearest = []
            for k, name in enumerate(("classes", "common")):
                rows = batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)
                nearest.append(np.min([distance(rows, r[k]) for r in references.values()] or [np.ones(len(n))], axis=0))
            failed = (n < 50) | (100 * batch["n_repeat_words"].to_numpy() > 50 * n)
            odd = (n >= MIN_WORDS_FOR_CLASSES) & (nearest[0] > max_class_distance)
            odd |= (n >= MIN_WORDS_FOR_COMMON) & (nearest[1] > max_word_distance)
            odd &= np.array([lang is None or lang in COMMON_WORDS for lang in batch["lang"].to_pylist()], bool)
            columns = [batch[c] for c in ("doc_id", *COUNTS)] + [pa.array(x) for x in (failed, ~failed & ~odd, *nearest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance"])

    out = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)])
    return profiles.mapInArrow(
        judged, out + ", base_failed boolean, kept boolean, class_distance double, word_distance double"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of ``documents``."""
    return distribution_quality(spark, read(spark, base_dir, "documents"))
