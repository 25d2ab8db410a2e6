"""The prefix trie against one built turn by turn. All chat turns here are made up."""

import hashlib
import random

import pytest

from tillwise.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def slow_trie(talks):
    """``talks``: role and text of every turn by conversation."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)

    def below(node):
        return [other for other in members if other[:len(node)] == node]

    def children(node):
        return [other for other in below(node) if len(other) == len(node) + 1]

    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode().split()) for other in below(node) if other)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                  sum(not children(other) for other in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, limit):
    rng = random.Random(limit)
    shared = [("system", "be kind"), ("user", "hello  there"), ("assistant", "hi\tyou")]
    talks = {}
    for conv in range(60):
        turns = shared[:rng.choice([0, 1, 3, 3])]
        turns = turns + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "one", "two words", "a b c"]))
                         for _ in range(rng.choice([0, 1, 2, 5]))]
        talks[conv * 70_000 - 100] = turns
    # Members of one conversation from several slices of ids, and a long chain.
    talks |= {conv: list(shared) for conv in (5, 3, 65_540, 10_000_000)}
    talks[9] = shared + [("user", "and so on")] * 40
    rows = [(conv, at, role or None, text or None, 1) for conv, turns in talks.items()
            for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, TURNS),
                        spark.createDataFrame([(conv,) for conv in talks], "conv_id long"), limit)
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == slow_trie(talks)


def test_no_conversations_and_rows_without_an_id(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    lost = spark.createDataFrame([(None, 1, "user", "hi", 1), (7, None, None, None, 1), (7, None, None, None, 1)], TURNS)
    assert sorted(row["depth"] for row in prefix_trie(lost).collect()) == [0, 1, 2]
