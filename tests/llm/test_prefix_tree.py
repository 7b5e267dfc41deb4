"""The tree of shared beginnings against one built in memory. All turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starload.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes of the conversations' beginnings, by listing every prefix of every one."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, who in members.items():
        own = (len(who) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += own
            leaves[path[:d]] += not children[path]
    hashed = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(who), len(path), min(members[path[:-1]]) if path else None, len(who), children[path], leaves[path], saved[path],
             hashed(c for c in who if len(conversations[c]) == len(path))) for path, who in members.items()}


def rows_of(conversations):
    return [(conv, i, *turn, "clash", "clash") for conv, turns in conversations.items() for i, turn in enumerate(turns)]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    said = [("user", "two words"), ("assistant", "two words"), ("user", ""), ("", "one\n\ttwo  three"), ("user", "été " * 50)]
    found = {i * 7: rng.choices(said, k=rng.randint(1, 9)) for i in range(60)}
    found |= {1000 + i: said[:3] for i in range(40)}  # a third of all are alike
    found |= {2000: said * 9, 2001: said * 9 + said[:1], 2002: said * 5}
    return found


@pytest.mark.parametrize("width", [1, 3, 8])
def test_tree_equals_all_prefixes(spark, conversations, width, monkeypatch):
    monkeypatch.setattr(prefix_tree, "PIECE_BITS", 3)
    rows = rows_of(conversations if width > 1 else {k: v for k, v in conversations.items() if len(v) < 6})
    want = tree(conversations if width > 1 else {k: v for k, v in conversations.items() if len(v) < 6})
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4), width=width).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_missing_values_and_repeated_rows(spark):
    rows = [(5, 1, None, "b"), (5, None, "user", "a"), (6, 0, "user", "a"), (6, 3, "", "b"), (6, 4, None, None), (6, 4, None, None),
            (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    more = spark.createDataFrame([(4,), (6,), (6,), (None,)], "conv_id long")
    got = prefix_tree.prefix_tree(turns, more).collect()
    assert {tuple(r) for r in got} == tree({4: [], 5: [("user", "a"), ("", "b")], 6: [("user", "a"), ("", "b"), ("", ""), ("", "")]})


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_tree(none).collect() == []
    got = prefix_tree.prefix_tree(none, spark.createDataFrame([(8,), (10,)], "conv_id long")).collect()
    assert {tuple(r) for r in got} == tree({8: [], 10: []})
