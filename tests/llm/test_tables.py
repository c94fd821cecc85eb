"""Whole tables through the functions that read them, against plain versions of the same result."""

import hashlib
import re
import zlib

import pytest
from corpus_rows import ODD_TEXTS, prose
from tokenizers import Tokenizer

from spark_ledger.llm import bpe, personal_data, quality, sharding, token_counts

# Addresses and numbers are made up for the test.
TEXTS = [*ODD_TEXTS, prose(1, 900), "write to ann@example.org, or 10.0.0.1", "999.1.1.1 and +1 (555) 010-0199; a@b a@b.c", "4111 1111 1111 1111"]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(len(t or "") > 20)) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark, tables_dir):
    library = Tokenizer.from_file(bpe.vocabulary_path("byte_bpe_50k.json"))
    rows = token_counts.token_counts_table(spark, tables_dir).collect()
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert {tuple(r) for r in rows} == {(i, len((t or "").encode()), sizes[i], sizes[i] > 1024) for i, t in enumerate(TEXTS)}


def test_counting_tokens_shuffles_nothing(spark, tables_dir):
    plan = token_counts.token_counts_table(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_round_trips(spark, tables_dir):
    library = Tokenizer.from_file(bpe.vocabulary_path("word_bpe_49k.json"))
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.add((i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in bpe.round_trip_table(spark, tables_dir).collect()} == expected


def test_shards(spark, tables_dir):
    rows = sharding.shard_documents_table(spark, tables_dir).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)}
    counts = [sum(r.shard == s for r in rows) for s in range(8)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(counts[s])) for s in range(8))


def test_quality_scores(spark, tables_dir):
    rows = quality.score_documents_table(spark, tables_dir).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in range(len(TEXTS))}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)


def test_personal_data(spark, tables_dir):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rows = {r.doc_id: r for r in personal_data.personal_data_table(spark, tables_dir).collect()}
    assert {i: r.n_email for i, r in rows.items()} == {i: len(list(email.finditer(t or ""))) for i, t in enumerate(TEXTS)}
    last = len(TEXTS) - 1
    assert (rows[last - 2].n_ip, rows[last - 1].n_ip, rows[last - 1].n_phone, rows[last].n_card) == (1, 0, 1, 1)
    assert rows[last].base_sha256 == sha("card:0:19")


def test_caches_hold_a_bounded_number_of_characters():
    cache = bpe.Cache(len, room=10_000)
    for n in range(5000):
        assert cache[f"{n:0{n % 300 + 1}}"] >= 1
        assert sum(len(text) + bpe.ENTRY for text in cache) <= 10_000
    assert all(len(text) <= bpe.LONGEST_KEPT for text in cache)
