"""Nearest labelled examples against brute force, and accuracy on held-out documents. All texts are made up."""

from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import toxicity

DOCS, LABELS = "doc_id long, text string, score string, nearest string", "doc_id long, toxic int"


def _index(rng, examples=500, words=40):
    vectors = rng.random((examples, words)) * (rng.random((examples, words)) < 0.1)
    vectors[100:200] = vectors[100]  # many equal examples
    vectors /= np.maximum(1e-9, np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)))
    example, word = np.nonzero(vectors)
    index = toxicity.ExampleIndex(np.arange(examples), rng.integers(0, 2, examples), (word, example, vectors[example, word]), words)
    return vectors, index


@pytest.mark.parametrize("left_out", [-1, 100, 7])
def test_the_nearest_examples_are_those_of_a_full_search(left_out):
    rng = np.random.default_rng(3)
    vectors, index = _index(rng)
    for query in [*vectors[::25], vectors[100]]:
        words = np.flatnonzero(query)
        found, cosines = index.nearest(words, query[words], 16, left_out)
        every = np.round(vectors @ query, 9)
        every[left_out if left_out >= 0 else []] = 0
        expected = [n for n in np.lexsort((np.arange(len(every)), -every))[:16] if every[n] > 0]
        assert np.allclose(cosines, every[expected])
        above = every[expected] > every[expected].min() if len(expected) else []
        assert set(np.array(expected)[above]) <= set(found) and len(found) == len(expected)


def test_words_count_whatever_their_case_and_place():
    known = {"ugly": 0, "élan": 1}
    assert toxicity.telling_counts("Ugly,UGLY2ugly éLAN uglyish", known) == Counter({0: 3, 1: 1})
    assert toxicity.telling_counts(None, known) == toxicity.telling_counts("", known) == Counter()
    assert toxicity.telling_counts("x " * 2_000_000 + "ugly", known) == Counter({0: 1})


def _documents(spark):
    texts = [(k, f"some calm words number{k % 7} here") for k in range(60)] + [(100 + k, f"you ugly brute number{k % 7}") for k in range(20)]
    odd = [(200, None), (201, ""), (202, "UGLY brute"), (203, "..."), (None, "ugly"), (100, "you ugly brute number0")]
    docs = spark.createDataFrame([(k, t, "clash", "clash") for k, t in texts + odd], DOCS)
    labels = [(k, int(k >= 100)) for k, _ in texts] + [(200, 1), (None, 1), (999, 0), (1, None), (100, 1)]
    return docs, spark.createDataFrame(labels, LABELS)


def test_scores_and_evidence(spark):
    docs, labels = _documents(spark)
    model = toxicity.fit_toxicity(docs, labels)
    assert {"ugly", "brute"} <= set(model.known)
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    for r in rows:
        toxic = "ugly" in (r.text or "").lower()
        assert (r.score >= 0.5) == toxic, r
        if toxic:
            assert len(r.nearest) == toxicity.NEAREST and all(n.toxic and n.doc_id >= 100 for n in r.nearest)
    found = {r.doc_id: r for r in rows}
    # Every example has a telling word, so nothing is known of texts without: they get the share of toxic examples.
    assert found[200].nearest == found[203].nearest == [] and found[200].score == found[201].score == pytest.approx(0.25)


def test_without_examples_of_both_classes(spark):
    docs, labels = _documents(spark)
    for known, score in ((labels.where("toxic = 0"), 0.0), (labels.where("toxic = 1"), 1.0), (labels.limit(0), 0.0)):
        model = toxicity.fit_toxicity(docs, known)
        assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {score}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert toxicity.fit_toxicity(docs.limit(0), labels).unknown == 0.0


def test_toxic_documents_are_found_among_held_out_ones(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = toxicity.document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * (counts[0, 0] + counts.get((0, 1), 0))
