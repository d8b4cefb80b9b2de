import numpy as np

from keyfall.llm import quality_model
from keyfall.llm.labelled import is_held_out
from keyfall.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    assert scored.count() == docs.count()
    rows = scored.join(labels.where(is_held_out()), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_texts_get_scores_that_depend_on_the_text_alone(spark):
    weights = np.random.default_rng(1).normal(size=1 << quality_model.BUCKET_BITS).astype(np.float32)
    texts = [None, "", " ", "a", "é", "long text " * 300_000, "a b", "日本 語"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[::-1])], "doc_id bigint, text string")
    scores = [r.score for r in quality_model.score(docs, weights).orderBy("doc_id").collect()]
    assert np.allclose(scores, scores[::-1]) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_model.fit(docs, labels) is None
    assert quality_model.score(docs, None).first().score == 0.5
    assert quality_model.score(docs.limit(0), None).count() == 0
