"""The trie of conversation prefixes against a plain dictionary of prefixes. All turns are made up."""

import hashlib
import random

import numpy as np
import pytest

from coldchain.llm.prefix_trie import DoubleArrayTrie, prefix_trie

RNG = random.Random(11)
SCHEMA = "conv_id long, turn long, role string, text string, depth int, edge string"


def expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == path)
        found.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows(conversations):
    return [(conv, k, role, text, 0, "x") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [1, 20, 100_000])
def test_nodes_match_a_dictionary_of_prefixes(spark, shard_turns):
    turns = [("user", "a b c"), ("assistant", "d e"), ("", ""), ("user", "  x\n")]
    conversations = {c: tuple(RNG.choices(turns, [6, 2, 1, 1], k=RNG.randint(0, 6))) for c in range(-3, 120)}
    conversations[500] = tuple(turns * 40)
    conversations[70_001] = conversations[5]  # far from its copy
    frame = spark.createDataFrame(rows(conversations), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(frame, ids, shard_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_odd_rows_have_defined_results(spark):
    odd = [(None, 1, "user", "no id", 0, ""), (1, 2, None, "b", 0, ""), (1, None, "user", None, 0, ""),
           (1, 2, None, "b", 0, ""), (2, None, "user", "", 0, "")]
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(odd, SCHEMA)).collect()]
    assert set(found) == expected({1: (("user", ""), ("", "b"), ("", "b")), 2: (("user", ""),)})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_holds_each_node_in_a_slot_of_its_own():
    for width in (2, 50, 3000):
        lengths = np.array([RNG.randint(0, 8) for _ in range(400)])
        turns = np.array([min(int(RNG.expovariate(0.05)), RNG.randrange(width)) for _ in range(lengths.sum())])
        starts = np.cumsum(lengths) - lengths
        trie, nodes = DoubleArrayTrie(turns, starts, lengths), {}
        for depth, (going, slots) in enumerate(trie.walk()):
            for row, slot in zip(going, slots.tolist()):
                assert nodes.setdefault(slot, tuple(turns[starts[row]:starts[row] + depth + 1])) == tuple(
                    turns[starts[row]:starts[row] + depth + 1])
        assert len(set(nodes.values())) == len(nodes)
