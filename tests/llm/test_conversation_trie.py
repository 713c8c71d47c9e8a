"""The conversation trie against a plain one in dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rulefold.llm import conversation_trie as tries


def _brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(held) - 1) * len(node[-1][1]) if node else 0
    return [
        (held[0], len(n), members[n[:-1]][0] if n else None, len(held), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in held if len(conversations[c]) == len(n)).encode()).hexdigest())
        for n, held in members.items()
    ]


@pytest.mark.parametrize("ends_bytes", [8, 2**20])
def test_trie_equals_brute_force(spark, monkeypatch, ends_bytes):
    """Made-up chats: a third are copies of one, others branch off from earlier ones, some have no turns."""
    monkeypatch.setattr(tries, "ENDS_BYTES", ends_bytes)
    rng = random.Random(3)
    chats: dict[int, list[tuple[str, str]]] = {}
    common = [("user", "hello"), ("assistant", "good day é"), ("user", "")]
    for c in range(600):
        kind = rng.random()
        old = chats[rng.choice(list(chats))] if chats else []
        new = [(rng.choice(["user", ""]), rng.choice("abcdef") * rng.randint(0, 3)) for _ in range(rng.randint(0, 4))]
        chats[c * 7 - 50] = common if kind < 0.35 else old[: rng.randint(0, len(old))] + new if kind < 0.9 else []
    chats[7] = [("user", str(i)) for i in range(300)]
    chats[8] = chats[7][:250]
    rows = [(c, i, r or None, t or None, 1) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", 1)], "conv_id long, turn long, role string, text string, path int")
    ids = spark.createDataFrame([(c,) for c in chats] + [(7,), (None,)], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = tries.conversation_trie(turns, ids)
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _brute_force(chats)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_turns_stand_in_order_with_null_first(spark):
    turns = spark.createDataFrame([(1, 2, "a", "x"), (1, None, "b", "y"), (1, 2, "a", "x"), (2, 0, "b", "y")], "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth): r.n_convs for r in tries.conversation_trie(turns, turns.select("conv_id")).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}


def test_no_conversations_make_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = tries.conversation_trie(turns, turns.select("conv_id"))
    assert found.columns == [f.split()[0] for f in tries.NODE.split(", ")] and found.count() == 0
