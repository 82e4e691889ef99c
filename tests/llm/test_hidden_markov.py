import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayflow.llm.hidden_markov import Model, document_scores, expected_counts, frequent_words, log_likelihoods, score_texts


@pytest.fixture
def model():
    random = np.random.default_rng(3)
    start, follow, emit = random.random(3), random.random((3, 3)), random.random((5, 3))
    return Model(start / start.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def paths(kinds, model):
    """Every path of states with its joint probability."""
    for path in itertools.product(range(3), repeat=len(kinds)):
        p = model.start[path[0]] * model.emit[kinds[0], path[0]]
        for (a, b), kind in zip(itertools.pairwise(path), kinds[1:], strict=True):
            p *= model.follow[a, b] * model.emit[kind, b]
        yield path, p


def test_likelihood_and_counts_equal_sums_over_all_paths(model):
    # more tokens together than the piece of a single text may have
    texts = [[0, 3, 1, 4], [2], [1, 1, 0]] * 80
    coded = [np.array(t, np.int16).tobytes() for t in texts]
    totals = [sum(p for _, p in paths(t, model)) for t in texts]
    assert log_likelihoods(coded, model) == pytest.approx([math.log10(t) for t in totals])
    start, follow, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, total in zip(texts, totals, strict=True):
        for path, p in paths(text, model):
            start[path[0]] += p / total
            for kind, state in zip(text, path, strict=True):
                emit[kind, state] += p / total
            for a, b in itertools.pairwise(path):
                follow[a, b] += p / total
    for got, want in zip(expected_counts(coded, model), (start, follow, emit), strict=True):
        assert got == pytest.approx(want)


def test_long_texts_count_one_first_state_and_every_token(model):
    found = expected_counts([np.array([0, 3, 1, 4, 2] * 300, np.int16).tobytes(), np.array([2], np.int16).tobytes()], model)
    assert found.start.sum() == pytest.approx(2) and found.emit.sum() == pytest.approx(1501)
    assert found.follow.sum() == pytest.approx(1499 - 2)


def test_frequent_words_come_in_order_and_leave_out_whole_counts(spark):
    counts = spark.createDataFrame([(bytes([65 + i]), n) for i, n in enumerate([5, 900, 1, 5, 70, 1, 1])], "word binary, n long")
    assert [(bytes(w), n) for w, n in frequent_words(counts, 4).itertuples(index=False)] == [(b"B", 900), (b"E", 70), (b"A", 5), (b"D", 5)]
    assert len(frequent_words(counts, 3)) == 2 and len(frequent_words(counts)) == 7 and frequent_words(counts.limit(0)).empty


def test_scores_by_counts_and_gain_on_held_out_texts(spark, sf001):
    rows = document_scores(spark, sf001).collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in own)
    unit = counts.total() + 0.5 * (len(counts) + 1)
    for r in rows:
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / unit) for t in tokens[r.doc_id]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(t in counts for t in tokens[r.doc_id]), counts.total())
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(tokens) and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_null_empty_and_repeated_texts(make_docs):
    docs = make_docs([None, "", "one two", "one two", "one " * 3000]).select("doc_id", "text", F.lit(True).alias("training"))
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 1 and rows[0].score == pytest.approx(rows[1].score)
    assert rows[2].score == pytest.approx(rows[3].score) and rows[4].n_tokens == 3001
    untrained = score_texts(docs.withColumn("training", F.lit(False))).collect()
    assert len(untrained) == 5 and all(abs(r.base_score) < 1e-9 and r.train_tokens == 0 for r in untrained)
    assert score_texts(docs.limit(0)).count() == 0
