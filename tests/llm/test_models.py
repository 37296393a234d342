"""The quality and language models: fits, held-out accuracy, odd rows."""

import os

import numpy as np

from tarmac.llm import language, quality
from tarmac.llm.queries import document_languages, document_quality


def test_additive_model_learns_a_product():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)  # no single feature tells
    model = quality.fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.85


def test_gradients_equal_differences():
    model = language.LanguageModel(["x", "y"], seed=3)
    words, targets = ["ab", "c", "abcd"], np.array([0, 1, 1])
    for weights, grads in model.gradients(words, targets)[1]:
        for name, grad in grads.items():
            place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
            weights[name] = weights[name].astype(np.float64)
            values = []
            for step in (1e-3, -2e-3):
                weights[name][place] += step
                values.append(model.gradients(words, targets)[0])
            weights[name][place] += 1e-3
            assert abs((values[0] - values[1]) / 2e-3 - grad[place]) < 1e-2 * abs(grad[place]) + 1e-5


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    found = [r for r in document_languages(spark, data_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == docs[r.doc_id] for r in found]) > 0.98
    found = [r for r in document_quality(spark, data_dir).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in found]) > 0.95


def test_odd_rows_and_no_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, None), (None, 1), (999, 0)], "doc_id long, quality int")
    scores = quality.score_quality(odd_docs, quality.train_quality(odd_docs, labels)).collect()
    assert len(scores) == odd_docs.count() and all(r.score == 0.5 for r in scores)
    found = language.predict_languages(odd_docs, language.train_languages(odd_docs)).collect()
    assert len(found) == len(scores) and all((r.lang_pred, r.score) == ("und", 0) for r in found)
    model = language.LanguageModel(["x", "y"])
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    for r in language.predict_languages(odd_docs.where("doc_id <> 3"), model).collect():
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or ""))
        assert 0 <= r.score <= 1
