"""Collocations against counting every phrase in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from spark_ledger.llm import collocations
from spark_ledger.llm.collocations import mine_collocations

SCHEMA = "lang string, text string, words string, a string"


def brute_force(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


def made_up_rows(seed):
    chooser = random.Random(seed)
    words = ["the", "The", "of", "é", "New", "York", "x-1", "in\xa0one", "long" * 2000, *(f"w{n}" for n in range(12))]
    weights = [9, 3, 8, 4, 5, 5, 2, 2, .1, *[1] * 12]
    rows = [(chooser.choice(["en", "de", None]), chooser.choice(["", " "]).join([""]) + "".join(
        w + chooser.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in chooser.choices(words, weights, k=chooser.randint(0, 120))), "x", None)
        for _ in range(120)]
    return rows + rows[:5] + [(None, None, None, None), ("en", "", None, None), ("fr", "once only", None, None)] + [("en", "new york city hall", None, None)] * 9


@pytest.mark.parametrize("top, shard", [(2000, 1 << 20), (7, 50)])
def test_equals_brute_force(spark, monkeypatch, top, shard):
    """The second case cuts texts into many small automata and unites them in steps."""
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    monkeypatch.setattr(collocations, "UNION_PATHS", shard)
    rows = made_up_rows(top)
    found = mine_collocations(spark.createDataFrame(rows, SCHEMA), top=top, least=6, ranges=3).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, top, 6)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
