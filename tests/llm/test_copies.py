import random
import re

from corpus_rows import no_documents, odd_documents, prose

from spark_ledger.llm import repeated_passages
from spark_ledger.llm.near_duplicates import near_duplicates
from spark_ledger.llm.repeated_passages import remove_repeated_passages


def _edited(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("edit%d" % rng.randint(0, 9999) if rng.random() < share else w for w in text.split())


def _components(texts: dict[int, str | None], words: int) -> dict[int, int]:
    """Brute force over all pairs."""
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_match_brute_force(spark):
    texts = {i: prose(i, 60) for i in range(1, 15)}
    base = prose(99, 120)
    texts |= {20 + i: _edited(base, 0.015 * (i % 4), i) for i in range(40)}
    texts |= {70: "", 71: None, 72: "Two words", 73: "two  WORDS", 74: texts[3].upper()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for words in (4, 5):
        got = {r.id: r.component_id for r in near_duplicates(docs, words=words).collect()}
        assert got == _components(texts, words)


def test_near_duplicates_of_odd_documents(spark):
    rows = near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 9
    found = {r.id: r.component_id for r in rows}
    assert found[4] == found[5] == 4 and found[1] == 1
    assert near_duplicates(no_documents(spark)).count() == 0


def test_groups_of_null_and_reused_ids(spark):
    """Id 1 stands for two texts with a near copy each; texts without id link as well."""
    one, other, third = prose(1, 100), prose(2, 100), prose(3, 100)
    rows = [(1, one), (1, other), (2, one + " end"), (3, other + " end"), (None, third), (7, third + " end"), (None, prose(4, 50)), (2, one + " end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (7, 7)]


def _left(texts: list[str], length: int = 400) -> list[tuple[int, int]]:
    """Brute force: removed bytes and runs of each text."""
    data, counts = [t.encode() for t in texts], {}
    for d in data:
        for k in range(len(d) - length + 1):
            counts[d[k:k + length]] = counts.get(d[k:k + length], 0) + 1
    found = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        found.append((sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    return found


def test_repeated_passages_match_brute_force(spark):
    passage, exact = prose(1, 80), prose(2, 200)[:400]
    texts = [prose(10, 50) + passage + prose(11, 30), passage + prose(12, 90), exact + prose(13, 5), prose(14, 60) + exact,
             prose(15, 40) + exact[1:], "mit " * 200, "Mit " * 60 + prose(16, 70), prose(17, 100), prose(17, 100), "é" * 450, prose(18, 60) * 3, "short", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.n_removed, r.n_spans) for r in remove_repeated_passages(docs).collect()}
    assert got == dict(enumerate(_left(texts)))


def test_places_of_a_common_passage_do_not_meet_in_one_task(spark, monkeypatch):
    together = repeated_passages._covered

    def few_together(batches):
        def checked():
            for batch in batches:
                anchors = batch.column("anchor").to_pylist()
                assert max(map(anchors.count, anchors), default=0) <= 20
                yield batch
        return together(checked())

    monkeypatch.setattr(repeated_passages, "_covered", few_together)
    monkeypatch.setattr(repeated_passages, "MOST_PLACES", 20, raising=False)
    passage = prose(1, 90)
    texts = [prose(100 + i, 40) + passage[i % 7:len(passage) - i % 5] + prose(200 + i, 40) for i in range(50)]
    texts += [texts[0], texts[1] + "more", passage[:399], passage[:400], passage[50:450] * 2, prose(3, 80), prose(4, 70) + prose(3, 80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.n_removed, r.n_spans) for r in remove_repeated_passages(docs).collect()}
    assert got == dict(enumerate(_left(texts)))


def test_texts_without_their_repeated_passages(spark):
    passage = prose(1, 90)
    texts = ["One. " + passage, passage + " Two.", "é" * 450, "Thrée.", None, prose(2, 90), prose(2, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.kept_text for r in remove_repeated_passages(docs).collect()}
    assert got == {0: "One. ", 1: " Two.", 2: "", 3: "Thrée.", 4: "", 5: "", 6: ""}


def test_halves_of_contexts_stay_few(spark):
    text = prose(1, 200).encode()
    contexts = spark.createDataFrame(
        [(1, i, 2, 352, 353, bytearray(text[i:i + 752])) for i in range(30)],
        "anchor long, context_id long, copies long, lead int, count int, context binary")
    halves = repeated_passages._halves(contexts, 48, 176).collect()
    assert len(halves) == 60 and {len(h.context) - h["count"] for h in halves} == {399}
    assert sum(h["count"] for h in halves) == 30 * 353


def test_repeated_passages_of_odd_documents(spark):
    found = {r.id: r for r in remove_repeated_passages(odd_documents(spark)).collect()}
    assert len(found) == 9 and found[7].n_removed == 70_000 and found[1].n_bytes == 0
    assert remove_repeated_passages(no_documents(spark)).count() == 0
