"""Encoding texts as tokens of a byte-level BPE vocabulary, and back.

A word is held as a row of parts and a row of the ranks of adjacent parts: a
scan finds the least rank, the boundary between its two parts goes, and the
ranks on both sides are looked up anew.  Many words take these steps together,
as the rows of one matrix.  That suits the short words that texts consist of;
a long one finds its least rank in a heap instead.

Words come from a pattern whose matches never reach over the space before a
word, so texts are cut there and the tokens of each piece are kept for the
next time that it occurs.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.common import read

VOCABULARY = "byte_bpe_50k.json"
# Bytes of the longest words that share a matrix; a heap finds the least rank of longer ones.
WIDTHS = (6, 12, 25, 50, 100)
# Pieces whose tokens a task keeps; when there are more, it begins anew.
KEPT_PIECES = 400_000
# Bytes of text, or tokens, in one batch of results.
BATCH_SIZE = 1 << 22

# Letters and numbers of Unicode versions after 16, which byte-level tokenizers still take for symbols.
_LATER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    r"\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    r"\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_LETTER, _NUMBER = rf"[\p{{L}}--[{_LATER}]]", rf"[\p{{N}}--[{_LATER}]]"
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?(?:[^\s\p{{L}}\p{{N}}]|[{_LATER}])+|\s+(?!\S)|\s+", regex.V1
)
PIECE = re.compile(r" (?=\S)")


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it is visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary, from the text of its JSON file."""

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        model, added = described["model"], described["added_tokens"]
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self._order = np.argsort(keys)
        self._keys, self._joined = keys[self._order], np.array([ids[a + b] for a, b in pairs], np.int32)
        self._ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self._byte_ids = np.array([ids[c] for c in byte_of], np.int32)
        self._bytes = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self._bytes |= {token["id"]: token["content"].encode() for token in added}
        self._added = {token["content"]: token["id"].to_bytes(4, "little") for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        # Tokens of pieces as the bytes of 32-bit numbers: of those after a space, and of those that begin a text.
        self._spaced: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text as the bytes of 32-bit little-endian numbers."""
        parts = [self._special.split(t) if self._special else [t] for t in texts]
        plain = iter(self._plain([p for own in parts for p in own[::2]]))
        return [b"".join(self._added[p] if k % 2 else next(plain) for k, p in enumerate(own)) for own in parts]

    def decode(self, ids: list[int]) -> str:
        """The text of tokens; bytes that aren't UTF-8 become U+FFFD, unknown tokens nothing."""
        known = self._bytes
        try:
            joined = b"".join(map(known.__getitem__, ids))
        except KeyError:
            joined = b"".join(known.get(i, b"") for i in ids)
        return joined.decode("utf-8", "replace")

    def _plain(self, texts: list[str]) -> list[bytes]:
        pieces = [PIECE.split(t) for t in texts]
        self._learn(self._first, {p[0] for p in pieces}, "")
        self._learn(self._spaced, {q for p in pieces for q in p[1:]}, " ")
        first, spaced = self._first, self._spaced
        return [first[p[0]] + b"".join(map(spaced.__getitem__, p[1:])) for p in pieces]

    def _learn(self, kept: dict[str, bytes], pieces: set[str], before: str) -> None:
        """Put the tokens of all ``pieces`` into ``kept``."""
        new = list(pieces.difference(kept))
        if len(kept) + len(new) > KEPT_PIECES:
            kept.clear()
            new = list(pieces)
        words = [WORD.findall(before + p) for p in new]
        tokens, ends = self.merge([w.encode() for own in words for w in own])
        last = np.cumsum([len(own) for own in words], dtype=np.int64)
        data, ends = tokens.tobytes(), np.concatenate(([0], ends * 4))
        low = 0
        for piece, high in zip(new, ends[last].tolist()):
            kept[piece] = data[low:high]
            low = high

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all ``words``, one after another, and where those of each word end."""
        sizes = np.array([len(w) for w in words], np.int64)
        counts, found = np.zeros(len(words), np.int64), []
        for low, width in zip((-1, *WIDTHS), WIDTHS):
            some = np.flatnonzero((sizes > low) & (sizes <= width))
            parts = self._merge_rows(b"".join([words[k] for k in some]), sizes[some], width)
            counts[some] = (parts >= 0).sum(axis=1)
            found.append((some, parts[parts >= 0]))
        for k in np.flatnonzero(sizes > WIDTHS[-1]):
            parts = self.merge_long(words[k])
            counts[k] = len(parts)
            found.append((np.array([k]), parts))
        ends = np.cumsum(counts)
        tokens = np.empty(ends[-1] if len(ends) else 0, "<i4")
        for some, parts in found:
            own = counts[some]
            starts = ends[some] - own
            tokens[np.repeat(starts - (np.cumsum(own) - own), own) + np.arange(len(parts))] = parts
        return tokens, ends

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of parts, the number of ranks where there is none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, pairs), len(self._keys) - 1)
        return np.where(self._keys[at] == pairs, self._order[at], len(self._keys))

    def _merge_rows(self, data: bytes, sizes: np.ndarray, width: int) -> np.ndarray:
        """A row of tokens for each word, -1 after the last; no word is longer than ``width``."""
        none = len(self._keys)
        parts = np.full((len(sizes), width + 1), -1, np.int32)
        parts[np.arange(width + 1) < sizes[:, None]] = self._byte_ids[np.frombuffer(data, np.uint8)]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        done, rows = parts.copy(), np.arange(len(sizes))
        columns = np.arange(width)
        while len(rows):
            k = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), k]
            live = least < none
            if not live.all():
                done[rows[~live]] = parts[~live]
                rows, parts, ranks, k, least = rows[live], parts[live], ranks[live], k[live], least[live]
            # Without the boundary between parts k and k + 1, all that follows moves up.
            after = columns > k[:, None]
            parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(after[:, 1:] | (columns[:-1] == k[:, None]), ranks[:, 1:], ranks[:, :-1])
            each = np.arange(len(rows))
            parts[each, k] = self._joined[least]
            ranks[each, k] = self._rank(parts[each, k], parts[each, k + 1])
            before = np.maximum(k - 1, 0)
            ranks[each, before] = np.where(k > 0, self._rank(parts[each, before], parts[each, k]), ranks[each, before])
        return done

    def merge_long(self, word: bytes) -> np.ndarray:
        """The tokens of one word, in time that hardly grows faster than it."""
        rank_of, n = self._ranks, len(word)
        part = self._byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]  # places of the parts around each part
        live = [(rank_of[pair], k, *pair) for k, pair in enumerate(zip(part, part[1:])) if pair in rank_of]
        heapq.heapify(live)
        while live:
            rank, a, left, right = heapq.heappop(live)
            b = after[a]
            if b >= n or part[a] != left or part[b] != right:
                continue  # a part has grown or gone since
            part[a], part[b] = int(self._joined[rank]), -1
            after[a] = after[b]
            if after[a] < n:
                before[after[a]] = a
            for x, y in ((before[a], a), (a, after[a])):
                if x >= 0 and y < n and (pair := (part[x], part[y])) in rank_of:
                    heapq.heappush(live, (rank_of[pair], x, *pair))
        return np.array([p for p in part if p >= 0], np.int32)


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> BytePairs:
    """The vocabulary, read once by a worker that runs several tasks."""
    return BytePairs(vocabulary)


def _sliced(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose rows have sizes of about ``BATCH_SIZE`` in all; null is 0."""
    first = held = 0
    for k, size in enumerate(sizes.to_pylist()):
        held += size or 0
        if held > BATCH_SIZE:
            yield batch.slice(first, k + 1 - first)
            first, held = k + 1, 0
    if first < batch.num_rows:
        yield batch.slice(first)


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of each text of ``docs`` (``doc_id, text``), in the file's ``vocabulary``.

    The driver reads the file.  Special tokens that stand in a text count as
    such; none is added.  Null and empty texts have no tokens, texts of any
    length are encoded whole.  One row per input row, repeated ones too;
    other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _loaded(shared.value).encode
        for batch in batches:
            for part in _sliced(batch, pc.binary_length(batch["text"])):
                found = encode([text or "" for text in part["text"].to_pylist()])
                ends = [0]
                for f in found:
                    ends.append(ends[-1] + len(f) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(found))])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode_texts(spark: SparkSession, encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, text``: the text of each row's tokens; no tokens or null give an empty text."""
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _loaded(shared.value).decode
        for batch in batches:
            for part in _sliced(batch, pc.list_value_length(batch["ids"])):
                counts = pc.fill_null(pc.list_value_length(part["ids"]), 0).to_numpy(zero_copy_only=False)
                ids, ends = part["ids"].flatten().to_numpy(zero_copy_only=False).tolist(), np.cumsum(counts).tolist()
                texts = pa.array([decode(ids[low:high]) for low, high in zip([0, *ends], ends)], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document of ``documents``: its number of tokens, and digests of them and of the text they decode to.

    ``vocabulary`` defaults to the 50,000-token file in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_texts(spark, read(spark, base_dir, "documents"), vocabulary)
    decoded = decode_texts(spark, encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
