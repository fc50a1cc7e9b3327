"""Shared beginnings of conversations against a brute-force tree.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from acctpulse.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def tree(spark, conversations):
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long").selectExpr(
        "conv_id", "cast(null as int) as place", "cast(null as string) as role", "cast(null as string) as text")
    return prefix_tree.shared_beginnings(names.unionByName(prefix_tree.in_places(spark.createDataFrame(rows, TURNS))))


def test_random_conversations_equal_the_brute_force_tree(spark):
    pick = random.Random(3)
    turns = [("user", "a b"), ("user", "a  b c"), ("assistant", "a b"), ("", "")]
    conversations = {pick.randrange(-50, 10**12): [pick.choice(turns) for _ in range(pick.randint(0, 7))] for _ in range(150)}
    got = [tuple(r) for r in tree(spark, conversations).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


def test_long_chains_that_branch_late(spark):
    start = [("user", f"word {i}") for i in range(70)]
    conversations = {1: start, 2: start[:40] + [("user", "x")] * 30, 3: start[:5], 10: start, 11: []}
    assert {tuple(r) for r in tree(spark, conversations).collect()} == brute_force(conversations)


def test_nulls_ties_extra_columns_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (2, 3, "", ""), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURNS)
    places = prefix_tree.in_places(turns.selectExpr("*", "1 as place", "'x' as depth")).selectExpr("*", "5 as a", "6 as n", "7 as id")
    got = {tuple(r) for r in prefix_tree.shared_beginnings(places).collect()}
    assert got == brute_force({1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", "")]})
    assert prefix_tree.shared_beginnings(prefix_tree.in_places(turns.limit(0))).collect() == []
