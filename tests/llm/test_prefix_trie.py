"""Prefix trie of made-up conversations against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from chainsift.llm.prefix_trie import conversation_paths, prefix_nodes
from chainsift.llm.radix_tree import RadixTree

COLUMNS = "conv_id long, turn long, role string, text string, depth long, n_convs string"


def expected(talks: dict[int, list]) -> set:
    members, ends = defaultdict(list), defaultdict(list)
    for k, turns in sorted(talks.items()):
        ends[tuple(turns)].append(k)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(k)
    children = defaultdict(list)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(sums[c][0] for c in children[node]) or 1
        saved = sum(sums[c][1] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        sums[node] = (leaves, saved)
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *sums[node],
         sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    }


@pytest.fixture(scope="module")
def talks() -> dict[int, list]:
    """Few different turns, so that many conversations begin alike."""
    rng = random.Random(5)
    turns = [(rng.choice(["user", "assistant", ""]), "é😀x"[: rng.randint(0, 3)] * rng.randint(1, 4)) for _ in range(12)]
    talks = {k * 977: rng.choices(turns, k=rng.randint(1, 6)) for k in range(400)}
    talks |= {k: talks[977] for k in range(-70, -5)}  # copies on both sides of a run of ids
    talks[3] = rng.choices(turns, k=300)
    return talks


@pytest.mark.parametrize("tree_bytes", [1, 2_000, 1 << 20])
def test_nodes(spark, talks, tree_bytes):
    rows = [(k, i or None, role or None, text or None, 9, "clash") for k, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    paths = conversation_paths(spark.createDataFrame(rows, COLUMNS).repartition(5))
    assert paths.count() == len(talks)
    found = prefix_nodes(paths, tree_bytes).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(talks)


def test_no_turns_and_no_rows(spark):
    paths = conversation_paths(spark.createDataFrame([], COLUMNS))
    assert prefix_nodes(paths).count() == 0
    silent = spark.sql("SELECT id AS conv_id, CAST(array() AS array<struct<id: string, chars: long>>) AS path FROM range(3)")
    assert set(map(tuple, prefix_nodes(silent).collect())) == expected({0: [], 1: [], 2: []})


def test_tree_layouts():
    rng = random.Random(2)
    keys = {bytes(rng.choices(range(256), k=rng.randint(0, 3))) for _ in range(9_000)} | {b"shared" * 9, b"shared" * 8 + b"x"}
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    layouts = set()
    found = {}
    for node, length in tree.bottom_up():
        layouts.add((type(node.children).__name__, getattr(node.children, "size", 256)))
        assert node.value is None or len(node.value) == length
        found |= {node.value: True} if node.value is not None else {}
    assert set(found) == keys
    assert layouts == {("Sorted", 4), ("Sorted", 16), ("Indexed", 48), ("Direct", 256)}
