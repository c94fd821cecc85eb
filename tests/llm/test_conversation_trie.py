"""The trie against one built turn by turn in Python.  All chat turns are made up for the test."""

import hashlib
import random

import pytest

from spark_ledger.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, more=()):
    turns = {c: [] for c in more if c is not None}
    for conv, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(conv, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv, sequence in turns.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(tuple(sequence[:depth]), []).append(conv)
        ends.setdefault(tuple(sequence), []).append(conv)
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(not any(o[:len(b)] == b and len(o) > len(b) for o in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        written = ",".join(map(str, sorted(ends.get(node, []))))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved,
                      hashlib.sha256(written.encode()).hexdigest()))
    return sorted(found, key=str)


def result(spark, rows, more=None):
    ids = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    return sorted((tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).select(COLUMNS).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    """Long shared beginnings, copies, conversations that end inside others, and two texts that differ only by role."""
    chooser = random.Random(seed)
    rows, known = [], [[]]
    for conv in range(70):
        start = chooser.choice(known)
        sequence = start[:chooser.randint(0, len(start))] + [
            (chooser.choice(["user", None]), chooser.choice(["a", "bé", "", None])) for _ in range(chooser.randint(0, 7))]
        known.append(sequence)
        rows += [(conv * 40000, turn, *content, "x") for turn, content in enumerate(sequence)]
    chooser.shuffle(rows)
    more = [conv * 40000 for conv in range(70)] + [None]
    assert result(spark, rows, more) == brute_force(rows, more)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "lost", None), (5, None, "user", "first", None), (5, 1, "user", "first", None), (5, 1, "user", "first", None),
            (-3, 2, None, None, None), (7, 0, "user", "x" * 500_000, None), (8, 0, "user", "x" * 500_000, None)]
    assert result(spark, rows) == brute_force(rows)


def test_no_conversations(spark):
    assert result(spark, []) == []
