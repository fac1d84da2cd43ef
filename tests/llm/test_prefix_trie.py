"""The trie of conversations against a plain version. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from voltlake.llm import prefix_trie
from voltlake.llm.prefix_trie import Messages

TURNS = "conv_id long, turn int, role string, text string, node string, shard int"


def expected(turns: list[tuple], silent: list[int]) -> list[tuple]:
    told = defaultdict(list, {c: [] for c in silent})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            told[conv_id].append(((turn is not None, turn or 0), (role or "", text or "")))
    members = defaultdict(list)
    paths = {c: tuple(t for _, t in sorted(ts, key=lambda x: x[0])) for c, ts in told.items()}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return [(
        min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(own) if paths[c] == node).encode()).hexdigest(),
    ) for node, own in members.items()]


@pytest.mark.parametrize("shard_members", [1, 5, 4096])
def test_nodes_are_as_counted_by_hand(spark, monkeypatch, shard_members):
    monkeypatch.setattr(prefix_trie, "SHARD_MEMBERS", shard_members)
    rng = random.Random(shard_members)
    turns = [(c, t, "user", "hi" if t < 2 else f"é{rng.randrange(3)}", "n", 1) for c in range(60) for t in range(rng.randrange(7))]
    turns += [(100, None, None, None, "n", 1), (100, 1, "user", "", "n", 1), (None, 1, "user", "lost", "n", 1)]
    turns += [(101, t, "user", "x" * 1000, "n", 1) for t in range(300)] + [(102, 0, "user", "y" * 300_000, "n", 1)]
    silent = list(range(60)) + [500]
    got = prefix_trie.prefix_trie(
        spark.createDataFrame(turns, TURNS), spark.createDataFrame([(c,) for c in silent], "conv_id long")
    ).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(turns, silent), key=str)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_messages_come_in_order_from_memory_and_disk():
    rng = random.Random(3)
    queue, waiting = Messages(limit=7), defaultdict(list)
    for depth in range(40, 0, -1):
        for node in sorted(n for d, n in waiting if d == depth):
            assert sorted(queue.take(depth, node)) == sorted(waiting[depth, node])
        for _ in range(rng.randrange(20)):
            to, node, totals = rng.randrange(depth), bytes([rng.randrange(5)]), (rng.randrange(3), 1)
            queue.send(to, node, totals)
            waiting[to, node].append(totals)
