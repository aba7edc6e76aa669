"""The conversation trie against one built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clientele.llm import prefix_trie


def brute_force(conversations):
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        sums[node] = sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)
        ends = ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard, partitions", [(500_000, 1), (20, 7)])
def test_nodes(spark, monkeypatch, shard, partitions):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "GROUP_BITS", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    draw = random.Random(6)
    # made-up turns: few different ones, so that openings repeat; many equal conversations; one very long one
    said = [("user", "hello there"), ("user", "help me  please"), ("assistant", "sure"), ("assistant", ""), ("", "sure")]
    conversations = {i: [draw.choice(said) for _ in range(draw.randrange(6))] for i in range(400)}
    conversations |= {1000 + i: said[:3] for i in range(100)} | {2000: said * 60, 2001: said * 59, -5: said[:1], 3000: []}
    rows = [(i, n or None, role or None, text or None, 0) for i, turns in conversations.items()
            for n, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", 0)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(partitions)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    try:
        got = prefix_trie.prefix_nodes(table, ids)
        assert sorted(map(tuple, got.collect()), key=str) == brute_force(conversations)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_conversations_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_nodes(turns).collect() == []
    ends = hashlib.sha256(b"4,10").hexdigest()
    ids = spark.createDataFrame([(10,), (4,), (4,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie.prefix_nodes(turns, ids).collect()] == [(4, 0, None, 2, 0, 1, 0, ends)]


def test_double_array_finds_its_children_only():
    draw, trie, children = random.Random(1), prefix_trie.DoubleArray(), {}
    nodes = [0]
    while nodes:
        turns = {node: sorted(draw.sample(range(50), draw.choice([1, 1, 2, 9]))) for node in nodes if len(children) < 3000}
        parents, steps = (np.array(x, np.int64) for x in ([n for n, ts in turns.items() for _ in ts],
                                                          [t for ts in turns.values() for t in ts]))
        if not len(parents):
            break
        trie.add(parents, steps)
        nodes = trie.step(parents, steps).tolist()
        children.update(zip(zip(parents.tolist(), steps.tolist()), nodes))
    assert len({*children.values()}) == len(children) and -1 not in children.values()
    for node in {n for n, _ in children}:
        found = trie.step(np.full(50, node), np.arange(50)).tolist()
        assert found == [children.get((node, t), -1) for t in range(50)]
