"""The toxicity classifier: learning, scoring in blocks, thresholds and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from rankeval.llm import toxicity as T


def test_small_language_has_its_own_threshold():
    counts = [("en", 100, 0, 5000), ("en", 600, 1, 5000), ("is", 620, 0, 40), ("is", 800, 1, 30), ("fo", 20, 1, 1)]
    found = T.language_thresholds(counts)
    assert found[None] == found["en"] == 0.5
    assert 0.62 < found["is"] <= 0.8
    assert 0.1 < found["fo"] <= 0.6
    assert T.language_thresholds([]) == {None: 0.5}


def test_all_labels_outside_training_count(spark, monkeypatch):
    """Short texts invented for the test; one language in fifty is rare."""
    monkeypatch.setattr(T, "STEPS", 50)
    seen = []
    monkeypatch.setattr(T, "language_thresholds", lambda counts: seen.extend(counts) or {None: 0.5})
    rows = [(i, "you fool" if i % 2 else "good day", "is" if i % 50 < 2 else "en") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    _, model = T.classify(docs, labels, sample_rows=100)
    assert sum(c[3] for c in seen) == 1000 - 75
    assert sum(c[3] for c in seen if c[0] == "is") > 30
    assert np.isfinite(model.bias) and T.classify(docs, labels.limit(0))[1].thresholds == {None: 0.5}


def plain_score(model, text):
    """The score of one text by plain convolution over all of its words."""
    vectors = model.embeddings[T.word_rows(text)].sum(1)
    vectors = np.concatenate([vectors, np.zeros((T.PAD + 1, T.DIM), np.float32)])
    pooled = [max(0, max(model.filter_bias[w][f] + sum(vectors[i + k] @ model.filters[w][k][:, f] for k in range(w))
                         for i in range(len(vectors) - T.PAD)))
              for w in T.WIDTHS for f in range(T.FILTERS)]
    return 1 / (1 + np.exp(-(np.dot(pooled, model.weights) + model.bias)))


def test_learns_words_and_scores_blocks_like_plain_convolution(monkeypatch):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 500, draw.integers(1, 60))) for _ in range(400)]
    texts = [t + " utter fool" if i % 2 else t for i, t in enumerate(texts)]
    model = T.train([T.word_rows(t) for t in texts[:300]], np.arange(300) % 2)
    scores = T.score_texts(model, [T.word_rows(t) for t in texts[300:]])
    assert ((scores >= 0.5) == np.arange(300, 400) % 2).mean() > 0.95
    some = [*texts[300:320], "", "one"]
    expected = [plain_score(model, t) for t in some]
    for block in (3, 50, 1 << 14):
        monkeypatch.setattr(T, "BLOCK", block)
        assert np.allclose(T.score_texts(model, [T.word_rows(t) for t in some]), expected, atol=1e-5)


def test_odd_rows_get_scores(spark, monkeypatch):
    monkeypatch.setattr(T, "STEPS", 50)
    rows = [(1, None, "en", 9.0), (2, "", None, 9.0), (5, "good day " * 200_000, "xx", 9.0), (3, "fool", "en", 9.0), (3, "fool", "en", 9.0), (4, "nice", "en", 9.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score double")
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (1, None)], "doc_id long, toxic int")
    found, model = T.classify(docs, labels)
    assert found.count() == 6 and found.filter("score BETWEEN 0 AND 1 AND toxic IS NOT NULL").count() == 6
    again = T.score(docs, model)
    assert again.columns == ["doc_id", "text", "lang", "score", "threshold", "toxic"]
    assert sorted(r.score for r in again.collect()) == sorted(r.score for r in found.collect())
    assert T.classify(docs.limit(0), labels)[0].collect() == []
