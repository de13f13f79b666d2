"""Role repair against an exhaustive search over short conversations.  All turns here are made up."""

import itertools
import random

import pytest

from revtide.llm import chat_repair as chat

CODES = {"system": 1, "user": 2, "assistant": 3}


def cheapest(roles):
    """Least cost over all ways to repair ``roles``, by trying every target role and insertion."""
    best = {0: 0.0}
    for role in roles:
        after = {}
        for before, cost in best.items():
            for new in (1, 2, 3):
                change = cost + (0 if new == CODES.get(role) else chat.RELABEL)
                for gap in [(), (1,), (2,), (3,)]:
                    path = [before, *gap, new]
                    if all(step in chat.LEGAL for step in itertools.pairwise(path)):
                        after[new] = min(after.get(new, 1e9), change + len(gap) * chat.INSERT)
                if new == before:
                    after[new] = min(after.get(new, 1e9), change + chat.MERGE)
        best = after
    return min(cost + {3: 0, 2: chat.INSERT}.get(state, 2 * chat.INSERT) for state, cost in best.items())


def check(rows, roles):
    """``rows`` are a legal sequence of the cheapest kind and hold every turn once."""
    price = {"keep": 0, "merge": chat.MERGE, "relabel": chat.RELABEL, "insert": chat.INSERT}
    cost, state = 0.0, 0
    turns = [r for r in rows if r["turn"] is not None]
    assert len(turns) == len(roles)
    given = iter(roles)
    for row in rows:
        new = CODES[row["role"]]
        role = next(given) if row["turn"] is not None else None
        cost += price[row["action"]]
        if row["action"] == "merge":
            assert new == state
            cost += 0 if role == row["role"] else chat.RELABEL
        else:
            assert (state, new) in chat.LEGAL
        state = new
    assert state == chat.FINAL and cost == cheapest(roles)


@pytest.mark.parametrize("partitions", [1, 7])
def test_repairs_are_legal_and_cheapest(spark, partitions):
    rng = random.Random(3)
    names = ["system", "user", "assistant", "tool", None]
    chats = {k: [rng.choice(names) for _ in range(rng.randint(1, 7))] for k in range(60)}
    chats[60] = [rng.choice(names) for _ in range(400)]  # spans partitions
    rows = [(k, t, role, f"{k}-{t}", 0) for k, roles in chats.items() for t, role in enumerate(roles)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = chat.repair_chats(spark, spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, part int"))
        found = {}
        for row in out.orderBy("position").collect():
            found.setdefault(row["conv_id"], []).append(row)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(found) == set(chats)
    for k, roles in chats.items():
        check(found[k], roles)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, 2, "assistant", "b")]
    out = chat.repair_chats(spark, spark.createDataFrame(rows, schema)).orderBy("conv_id", "position").collect()
    assert [r["action"] for r in out if r["conv_id"] == 1] == ["keep", "merge", "keep"]
    assert "".join(r["rendered"] for r in out if r["conv_id"] == 1) == "<|user|>\na\na\n<|assistant|>\nb\n"
    assert len([r for r in out if r["conv_id"] is None]) == 2
    assert chat.repair_chats(spark, spark.createDataFrame([], schema)).count() == 0
