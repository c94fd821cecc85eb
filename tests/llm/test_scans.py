import random
import re
import time

import numpy as np
from corpus_rows import no_documents, odd_documents, prose

from spark_ledger.llm import decontamination
from spark_ledger.llm.decontamination import find_benchmark_passages
from spark_ledger.llm.hamming_search import nearest_codes
from spark_ledger.llm.licenses import scan_licenses
from spark_ledger.llm.personal_data import find_personal_data, pattern_spans, train_secret_finder


def test_edited_benchmark_passages_are_found(spark):
    items = {i: prose(100 + i, 20 + i) for i in range(12)}
    docs, expected, rng = [], set(), random.Random(2)
    for i, text in items.items():
        words = text.split()
        for _ in range(len(words) // 5):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, prose(i, 50) + ". " + ", ".join(words).upper() + "! " + prose(i + 50, 50)))
        expected.add((i, i))
    docs += [(100 + i, prose(500 + i, 200)) for i in range(10)]
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, "")], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.id, r.item_id) for r in found.collect()} == expected
    assert find_benchmark_passages(odd_documents(spark), benchmark).count() == 0
    assert find_benchmark_passages(no_documents(spark), benchmark).count() == 0
    assert find_benchmark_passages(odd_documents(spark), benchmark.limit(0)).count() == 0


def test_passages_of_long_items_are_found_whatever_the_edits(spark):
    rng, items, docs = random.Random(3), [], []
    for i in range(60):
        size, kind = (100, 200)[i % 2], ("substitute", "insert", "delete")[i % 3]
        items.append((i, prose(1000 + i, size)))
        words = items[-1][1].split()
        for at in sorted(rng.sample(range(size), size // 5), reverse=True):
            words[at:at + 1] = {"substitute": ["changed"], "insert": ["added", words[at]], "delete": []}[kind]
        docs.append((i, " ".join([prose(2000 + i, 50), *words, prose(3000 + i, 50)])))
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(i, i) for i in range(60)]


def test_license_templates_accept_only_their_wording(spark):
    texts = ["Released under the MIT License.", "GNU General Public License, either version 3 of the License, or (at your option) any later version",
             "GNU General Private License version 3", "Copyright (c) 2024 Some Body. All rights reserved", "Under the\nMIT\nlicense; CC BY-NC 4.0"]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [sorted({m.label for m in r.matches}) for r in rows] == [["mit"], ["gpl-3"], [], ["all-rights-reserved"], ["cc-by-nc", "mit"]]
    assert rows[1].matches[0].share > 0.7 and rows[0].n_words == 5
    assert scan_licenses(odd_documents(spark)).count() == 9 and scan_licenses(no_documents(spark)).count() == 0


def test_license_texts_that_open_alike_are_told_apart(spark):
    mit = ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so""",
        """, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software""",
        """. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ", provided that the above copyright notice and this permission notice appear in all copies",
        """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""")
    texts = {"mit": "".join(mit), "mit-0": mit[0] + mit[2], "json": mit[0] + mit[1] + ". The Software shall be used for Good, not Evil" + mit[2],
             "isc": "".join(isc), "0bsd": isc[0] + isc[2], "": mit[0]}
    rows = scan_licenses(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {r.name: [m.label for m in r.matches] for r in rows} == {name: [name] if name else [] for name in texts}


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    codes = np.concatenate([rng.integers(0, 256, (300, 8)), np.repeat(rng.integers(0, 256, (1, 8)), 150, axis=0)]).astype(np.uint8)
    rows = spark.createDataFrame([(i, bytearray(c.tobytes())) for i, c in enumerate(codes)] + [(1000, None), (1001, bytearray(b"ab"))], "id long, code binary")
    found = nearest_codes(rows, rows.where("id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()
    for query in range(0, 450, 20):
        distance = np.bitwise_count(codes ^ codes[query]).sum(axis=1)
        best = np.lexsort((np.arange(450), distance))[:7]
        assert [(r.id, r.distance) for r in found if r.query_id == query] == [(i, distance[i]) for i in best]
    assert nearest_codes(rows.limit(0), rows).count() == 0 and nearest_codes(rows, rows.limit(0)).count() == 0


def test_repeated_queries_get_whole_answers(spark):
    rows = spark.createDataFrame([(i, bytearray([i, 0])) for i in range(9)] + [(0, bytearray([0, 0])), (0, bytearray([255, 255]))], "id long, code binary")
    found = nearest_codes(rows, rows.where("id = 0"), k=6).groupBy("query_id", "rank").count().collect()
    assert {(r.query_id, r["rank"]): r["count"] for r in found} == {(0, rank): 2 for rank in range(1, 7)}


def test_emails_and_addresses_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
    chooser = random.Random(6)
    for _ in range(20_000):
        text = "".join(chooser.choices("ab1@@..-_ é", k=chooser.randint(0, 25)))
        assert [s[1:] for s in pattern_spans(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        text = "".join(chooser.choices("12..x", k=chooser.randint(0, 25)))
        assert [s[1:] for s in pattern_spans(text) if s[0] == "ip"] == [
            m.span() for m in address.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]


def test_long_runs_take_time_in_proportion(spark):
    begin = time.monotonic()
    assert pattern_spans("a" * 1_000_000 + "@x.org " + "@" + "b" * 1_000_000) == [("email", 0, 1_000_006)]
    assert pattern_spans("7" * 1_000_000) == []
    assert time.monotonic() - begin < 5


def test_personal_data_is_found_and_masked(spark):
    # All addresses, numbers and keys are made up.
    text = "é mail a.b@mail.example.com or 10.0.0.255, 999.1.1.1, card 4111 1111 1111 1111, +1 (555) 010-9999 password=0f3a9c77d1e24b5a61 end"
    model = train_secret_finder()
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words only")], "doc_id long, text string")
    rows = find_personal_data(docs, model, masked_column="masked").orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in rows[0].spans] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("secret", "0f3a9c77d1e24b5a61")]
    assert rows[0].masked == "é mail [EMAIL] or [IP], 999.1.1.1, card [CARD], [PHONE] password=[SECRET] end"
    assert rows[1].masked is None and rows[1].spans == [] and rows[2].masked == "plain words only"
    assert find_personal_data(odd_documents(spark), model).count() == 9 and find_personal_data(no_documents(spark), model).count() == 0


def test_samples_find_nearly_all_passages_that_exact_search_finds(monkeypatch):
    rng = np.random.default_rng(8)
    for size in (20, 100, 200):
        items, texts = rng.integers(1, 1 << 60, (60, size), dtype=np.uint64), []
        for n, item in enumerate(items):
            at = rng.choice(size, size // 5, replace=False)
            other = rng.integers(1, 1 << 60, size, dtype=np.uint64)
            edited = np.delete(item, at) if n % 2 else np.insert(item, at, other[:len(at)])
            texts.append(np.concatenate([other, edited, other]))
        first = np.cumsum([0, *map(len, texts)])
        finder = decontamination.Finder([decontamination.Item(n, item, size // 5) for n, item in enumerate(items)])
        found = {f[:2] for f in finder.find(np.concatenate(texts), first)}
        with monkeypatch.context() as patch:
            patch.setattr(decontamination, "sampling_for", lambda size, edits: None)
            every = {f[:2] for f in finder.find(np.concatenate(texts), first)}
        assert every == {(n, n) for n in range(60)}
        assert found <= every and len(found) >= 0.95 * len(every)
