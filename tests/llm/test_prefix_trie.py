"""The trie of conversation beginnings against a plain one built from dictionaries."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from geomatch.llm.prefix_trie import NODES, prefix_trie


def plain_trie(turns, silent=()):
    said = {c: [] for c in silent}
    for conv_id, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        said.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, own in said.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv_id)
    found = Counter()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = lambda n: [m for m in below if len(m) == len(n) + 1 and m[: len(n)] == n]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children(m) for m in below)
        found[min(convs), len(node), parent, len(convs), len(children(node)), leaves, saved, sha256(ends.encode()).hexdigest()] += 1
    return found


def nodes(frame):
    return Counter(tuple(r) for r in frame.select(NODES).collect())


DDL = "conv_id long, turn int, role string, text string, block string, at int"


@pytest.mark.parametrize("block_turns", [7, 40, 100_000])
def test_trie_equals_a_plain_one_for_blocks_of_any_size(spark, block_turns):
    # Conversations made up for the test: few different turns, so many begin alike or are equal.
    chance = Random(block_turns)
    turns = [(c, t, chance.choice(["user", None]), chance.choice(["a b", "c", None])) for c in range(-3, 90) for t in range(chance.choice([1, 2, 2, 5]))]
    turns += [(c, t, "user", "the same  words") for c in range(100, 130) for t in range(3)] + [(None, 1, "user", "x"), (5000, None, "a", "first"), (5000, -1, "a", "then")]
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], DDL).repartition(3)
    silent = spark.createDataFrame([(7000,), (1,), (None,), (7000,)], "conv_id long")
    assert nodes(prefix_trie(frame, silent, block_turns)) == plain_trie(turns, [7000])


def test_tries_without_turns(spark):
    none = spark.createDataFrame([], DDL)
    assert prefix_trie(none).count() == 0
    silent = spark.createDataFrame([(2,), (10,)], "conv_id long")
    assert nodes(prefix_trie(none, silent)) == plain_trie([], [2, 10])
    assert prefix_trie(none, silent).first().n_leaves == 1
