"""Prefix tries against plain sets of prefixes, on conversations made up for the test."""

from collections import defaultdict
from hashlib import sha256

import numpy as np

from kinesync.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string, place int, key string"


def _plain(talks):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv in sorted(talks):
        turns = tuple(talks[conv])
        ends[turns].append(str(conv))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, tokens, rows = {}, {}, []
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        tokens[start] = sum(tokens[c] for c in children[start]) + (len(start) and (len(members[start]) - 1) * len(start[-1][1]))
        rows.append((members[start][0], len(start), members[start[:-1]][0] if start else None, len(members[start]), len(children[start]),
                     leaves[start], tokens[start], sha256(",".join(ends[start]).encode()).hexdigest()))
    return sorted(rows, key=str)


def _trie(spark, rows):
    made = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, pt.prefix_trie(pt.turn_lists(made)).collect()), key=str)


def test_trie_equals_plain_prefixes(spark, monkeypatch):
    monkeypatch.setattr(pt, "SHARD_TURNS", 150)
    rng = np.random.default_rng(3)
    talks = {int(c): [("user" if t % 2 else "", "é" * int(x)) for t, x in enumerate(rng.integers(0, 3, rng.integers(1, 9)))] for c in range(-20, 150)}
    talks |= {200 + c: [("user", "same")] * 20 for c in range(120)}  # one conversation held many times
    talks |= {400: [("user", "same")] * 300, 401: [("user", "same")] * 299 + [("user", "other")]}
    rows = [(c, t, role or None, text or None, 1, "k") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    assert _trie(spark, rows + [(None, 1, "user", "no conversation", 1, "k")]) == _plain(talks)


def test_missing_turn_numbers_come_first_and_repeated_ones_stay(spark):
    rows = [(1, 2, "a", "z", 1, "k"), (1, None, "a", "first", 1, "k"), (1, 2, "a", "z", 1, "k"), (2, 5, "a", "first", 1, "k")]
    assert _trie(spark, rows) == _plain({1: [("a", "first"), ("a", "z"), ("a", "z")], 2: [("a", "first")]})


def test_conversations_without_turns_and_none_at_all(spark):
    lists = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<struct<a:long,b:long,chars:long>>")
    assert [tuple(r) for r in pt.prefix_trie(lists).collect()] == _plain({3: [], 5: []})
    assert pt.prefix_trie(lists.where("false")).count() == 0
