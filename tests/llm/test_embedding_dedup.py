import math

import numpy as np

from stayflow.llm import embedding_dedup
from stayflow.llm.embedding_dedup import link_vectors


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((600, 16))
    vectors = np.concatenate([centres, centres[:300] + 0.07 * random.standard_normal((300, 16)), centres[:50] + 0.07 * random.standard_normal((50, 16)), np.repeat(centres[:1], 200, axis=0)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    rows = sorted(link_vectors(frame, leaf_rows=100).collect())
    found, true = np.array([r.n_links for r in rows]), close.sum(axis=1) - 1
    assert (found <= true).all() and found.sum() > 0.98 * true.sum()
    reach = np.arange(len(vectors))
    for _ in range(20):
        reach = np.array([reach[c].min() for c in close])
    assert np.mean([r.component_id == x for r, x in zip(rows, reach, strict=True)]) > 0.99


def test_odd_vectors_have_no_links(spark):
    rows = [[1.0, 0.0], [2.0, 0.0], None, [], [0.0, 0.0], [0.0, 0.0], [math.nan, 1.0], [math.inf, 1.0], [None, 1.0], [1.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "id long, vector array<double>")
    found = {r.id: (r.n_links, r.component_id) for r in link_vectors(frame).collect()}
    assert found == {0: (1, 0), 1: (1, 0)} | {i: (0, i) for i in range(2, 10)}
    assert link_vectors(frame.limit(0)).count() == 0


def test_large_groups_and_every_length_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_NUMBERS", 16_000)
    random = np.random.default_rng(3)
    group = random.standard_normal(32) + 0.15 * random.standard_normal((3000, 32))
    other = random.standard_normal(8) + 0.05 * random.standard_normal((40, 8))
    rows = [*group.tolist(), *other.tolist(), *random.standard_normal((500, 32)).tolist()]
    found = {r.id: r for r in link_vectors(spark.createDataFrame(list(enumerate(rows)), "id long, vector array<double>"), leaf_rows=50).collect()}
    for first, vectors in ((0, group), (3000, other)):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
        links = np.array([found[first + i].n_links for i in range(len(vectors))])
        assert true.mean() > 0.5 * len(vectors) and (links <= true).all() and links.sum() > 0.99 * true.sum()
        assert {found[first + i].component_id for i in np.flatnonzero(true)} == {first}


def test_lengths_beyond_the_range_of_squares(spark):
    rows = [[1e-200, 1e-200], [1.0, 0.2], [1e200, 1e200], [2.0, 2.1]]
    frame = spark.createDataFrame(list(enumerate(rows)), "id long, vector array<double>")
    assert {r.id: (r.n_links, r.component_id) for r in link_vectors(frame).collect()} == {0: (2, 0), 1: (0, 1), 2: (2, 0), 3: (2, 0)}
