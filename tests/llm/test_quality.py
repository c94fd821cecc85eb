from corpus_rows import no_documents, odd_documents, prose

from spark_ledger.llm.quality import fit_quality, score_quality


def test_held_out_documents_are_told_apart(spark):
    texts = [(i, prose(i, 60 + i) if i % 3 else prose(i, 20) + " BUY!! NOW!!" * 30) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(250, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert sum((scores[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)) >= 97
    odd = score_quality(odd_documents(spark), model).collect()
    assert len(odd) == 9 and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(no_documents(spark), model).count() == 0


def test_without_labels_every_score_is_one_half(spark):
    docs = odd_documents(spark)
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None and {r.score for r in score_quality(docs, model).collect()} == {0.5}
