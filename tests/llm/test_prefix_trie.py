"""The prefix trie against brute force, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shelfwatch.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children, leaves, saved = defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda path: hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest()
    return [(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children.get(p, 0), leaves[p], saved[p], digest(p)) for p, m in members.items()]


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)
    made = {c: [(rng.choice(["", "user"]), rng.choice(["", "é", "yes"])) for _ in range(rng.choice([0, 1, 2, 3, 7, 8, 9, 40]))] for c in range(-20, 150)}
    made |= {c: made[7] for c in range(5000, 14_000)}  # copies, in more than one list of keys
    made[200] = [("user", "a" * i) for i in range(300)]
    made[201] = made[200][:129]
    rows = [(c, i or None, r or None, t or None, "x", 1) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x", 1))
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), every=every).collect()
    assert in_order(got) == in_order(expected(made))


def test_repeated_turns_have_one_order(spark):
    rows = [(c, 1, r, t, "x", 1) for c, order in ((1, 1), (2, -1)) for r, t in [("a", "x"), ("b", "y"), ("b", "y")][::order]]
    assert max(r["n_convs"] for r in prefix_trie(spark.createDataFrame(rows, TURNS)).where("depth = 3").collect()) == 2


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
