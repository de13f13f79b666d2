"""Minimum-cost repair of role sequences in conversations.

Turns must follow a small automaton: an optional system turn, then user and
assistant in alternation, ending with the assistant.  Each turn may be kept,
merged into the turn before it, given another role, or preceded by an empty
turn of the missing role; dynamic programming finds the cheapest way.

One turn is a small matrix of costs from state to state, and matrices of
neighbouring turns combine by (min, +) products.  Turns are therefore sorted
and cut into partitions without regard to conversations: a conversation that
spans partitions is solved from one matrix a partition, then every partition
repairs its own turns between the known states at its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.common import read
from revtide.sources.tables import materialize

ROLES = ("system", "user", "assistant")
# States: nothing yet, or the role of the last turn.
START, STATES = 0, 1 + len(ROLES)
LEGAL = {(START, 1), (START, 2), (1, 2), (2, 3), (3, 2)}
FINAL = 3
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
HEADERS = {"system": "<|system|>\n", "user": "<|user|>\n", "assistant": "<|assistant|>\n"}

@lru_cache(None)
def steps(role: int) -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, int, tuple[int, ...]]]]:
    """Costs from state to state over a turn of ``role`` (0: none of the known), and how: action, new role, insertions."""
    cost, how = np.full((STATES, STATES), np.inf), {}
    for before in range(STATES):
        for new in range(1, STATES):
            change = 0.0 if new == role else RELABEL
            ways = [(change, "keep" if new == role else "relabel", new, ())] if (before, new) in LEGAL else []
            if before == new:
                ways.append((change + MERGE, "merge", new, ()))
            ways += [
                (change + INSERT, "keep" if new == role else "relabel", new, (empty,))
                for empty in range(1, STATES)
                if (before, empty) in LEGAL and (empty, new) in LEGAL
            ]
            if ways:
                best = min(ways, key=lambda w: w[0])
                cost[before, new], how[before, new] = best[0], best[1:]
    return cost, how


def closing(last: int) -> tuple[float, tuple[int, ...]]:
    """Cost and empty turns that end a conversation legally after ``last``."""
    return (0.0, ()) if last == FINAL else (INSERT, (3,)) if last == 2 else (2 * INSERT, (2, 3))


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).min(axis=1)


def span_cost(roles: list[int]) -> np.ndarray:
    total = np.where(np.eye(STATES, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = product(total, steps(role)[0])
    return total


def best_path(roles: list[int], entry: int, leave: int | None) -> list[int]:
    """States after each turn on the cheapest way from ``entry`` to ``leave`` (None: to a legal end)."""
    reach = [np.where(np.arange(STATES) == entry, 0.0, np.inf)]
    for role in roles:
        reach.append((reach[-1][:, None] + steps(role)[0]).min(axis=0))
    at = int(np.argmin(reach[-1] + [closing(s)[0] for s in range(STATES)])) if leave is None else leave
    path = [at]
    for k in range(len(roles) - 1, 0, -1):
        at = int(np.argmin(reach[k] + steps(roles[k])[0][:, at]))
        path.append(at)
    return path[::-1]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's place in its sorted partition."""
    seen = 0
    for batch in batches:
        place = pa.array(np.arange(seen, seen + batch.num_rows, dtype=np.int64))
        seen += batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, place], [*batch.schema.names, "place"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[dict]]]:
    """Turns of each conversation within each sorted partition: part, conv_id, rows."""
    at, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if at != (row["part"], row["conv_id"]):
                if rows:
                    yield *at, rows
                at, rows = (row["part"], row["conv_id"]), []
            rows.append(row)
    if rows:
        yield *at, rows


def _code(role: str | None) -> int:
    return ROLES.index(role) + 1 if role in ROLES else 0


def _piece_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, conv, rows in _pieces(batches):
        costs = span_cost([_code(r["role"]) for r in rows]).ravel().tolist()
        yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": conv, "costs": costs}], COSTS)


COSTS = pa.schema([("part", pa.int64()), ("conv_id", pa.int64()), ("costs", pa.list_(pa.float64()))])


def edge_states(pieces: list) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """States before and after each piece of the conversations that span partitions."""
    chains: dict = {}
    for piece in sorted(pieces, key=lambda p: p["part"]):
        chains.setdefault(piece["conv_id"], []).append(piece)
    states = {}
    for conv, chain in chains.items():
        costs = [np.array(p["costs"]).reshape(STATES, STATES) for p in chain]
        reach = [np.where(np.arange(STATES) == START, 0.0, np.inf)]
        for cost in costs:
            reach.append((reach[-1][:, None] + cost).min(axis=0))
        leave = int(np.argmin(reach[-1] + [closing(s)[0] for s in range(STATES)]))
        last = None
        for k in range(len(chain) - 1, -1, -1):
            enter = int(np.argmin(reach[k] + costs[k][:, leave]))
            states[chain[k]["part"], conv] = enter, last
            leave = last = enter
    return states


def repair_chats(spark: SparkSession, turns: DataFrame, headers: dict[str, str] = HEADERS) -> DataFrame:
    """Legal, rendered conversations from ``turns`` (``conv_id, turn, role, text``).

    Returns one row per turn and per inserted empty turn: ``conv_id, position,
    turn, role, action, rendered``.  Joined in order of ``position``, the
    ``rendered`` pieces of a conversation are its text for training; a merged
    turn continues the one before it.  ``turn`` is null for insertions.  Turns
    of equal number are ordered by role and text; a null turn number comes
    first, a null or unknown role is relabelled, a null text is empty, and
    turns without a ``conv_id`` form one conversation.
    """
    keys = ["conv_id", "turn", "role", "text"]
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = turns.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("part", F.spark_partition_id().cast("long"))
    schema = "conv_id long, turn long, role string, text string, part long, place long"
    ordered = materialize(spark, ordered.mapInArrow(_numbered, schema), "ordered-turns")
    spanning = ordered.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    # A sorted partition shares a conversation with the next at most, so there are fewer of these than partitions.
    spanning = F.broadcast(spanning.where("first < last").select(F.col("conv_id").alias("spanning_id")))
    split = ordered.select("conv_id", "part", "place", "role").join(
        spanning, F.col("conv_id").eqNullSafe(F.col("spanning_id")), "left_semi"
    )
    split = split.repartition("part").sortWithinPartitions("part", "place")
    states = edge_states(split.mapInArrow(_piece_costs, "part long, conv_id long, costs array<double>").collect())

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for part, conv, rows in _pieces(batches):
            out += _repaired_rows(part, conv, rows, *states.get((part, conv), (START, None)), headers)
            if len(out) >= 2000:
                yield pa.RecordBatch.from_pylist(out, OUT)
                out = []
        yield pa.RecordBatch.from_pylist(out, OUT)

    return ordered.repartition("part").sortWithinPartitions("part", "place").mapInArrow(
        repaired, "conv_id long, position long, turn long, role string, action string, rendered string"
    )


OUT = pa.schema(
    [("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64())]
    + [(name, pa.string()) for name in ("role", "action", "rendered")]
)


def _repaired_rows(part, conv, rows, entry, leave, headers) -> list[dict]:
    """Output rows of one piece; ``position`` leaves room for two insertions beside each turn."""
    codes = [_code(r["role"]) for r in rows]
    out, before = [], entry

    def add(position, turn, state, action, rendered):
        out.append(
            {"conv_id": conv, "position": position, "turn": turn, "role": ROLES[state - 1], "action": action, "rendered": rendered}
        )

    for row, code, state in zip(rows, codes, best_path(codes, entry, leave)):
        action, _, empty = steps(code)[1][before, state]
        position = (part << 40) + row["place"] * 4
        for inserted in empty:
            add(position, None, inserted, "insert", headers[ROLES[inserted - 1]] + "\n")
        head = "" if action == "merge" else headers[ROLES[state - 1]]
        add(position + 1, row["turn"], state, action, head + (row["text"] or "") + "\n")
        before = state
    if leave is None:
        for k, inserted in enumerate(closing(before)[1]):
            add(position + 2 + k, None, inserted, "insert", headers[ROLES[inserted - 1]] + "\n")
    return out


def repaired_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every turn of ``conversations`` as the cheapest legal role sequence has it, rendered for training."""
    return repair_chats(spark, read(spark, base_dir, "conversations"))
