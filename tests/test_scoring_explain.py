import itertools
import math
import tracemalloc

import numpy as np
import pytest

from stayflow import config
from stayflow.operators import encoding, explain, trees
from stayflow.sources.tables import read_table


def made_up_forest():
    # made-up two-tree model over three features, with repeated features on a path
    rows = []
    t0 = [
        (0, "a", 0.5, 1, 2, 10.0, None), (1, "b", 1.5, 3, 4, 6.0, None), (2, "a", 2.5, 5, 6, 4.0, None),
        (3, None, None, None, None, 2.0, (0.7, 0.2, 0.1)), (4, None, None, None, None, 4.0, (0.1, 0.3, 0.6)),
        (5, None, None, None, None, 1.0, (0.2, 0.2, 0.6)), (6, None, None, None, None, 3.0, (0.5, 0.4, 0.1)),
    ]
    t1 = [
        (0, "c", 0.0, 1, 2, 8.0, None), (1, None, None, None, None, 5.0, (0.3, 0.3, 0.4)),
        (2, "b", 0.5, 3, 4, 3.0, None), (3, None, None, None, None, 1.0, (0.9, 0.05, 0.05)),
        (4, None, None, None, None, 2.0, (0.0, 1.0, 0.0)),
    ]
    for t, nodes in enumerate((t0, t1)):
        for node, f, thr, l, r, cov, v in nodes:
            rows.append({"tree": t, "node": node, "feature": f, "threshold": thr, "left_child": l, "right_child": r,
                         "cover": cov, "value_short": v and v[0], "value_medium": v and v[1], "value_long": v and v[2]})
    return rows


def expected_value(model, x, subset):
    """f_S by recursion: follow x on features in S, cover-weighted average elsewhere."""
    total = np.zeros(3)
    for root in model.roots:
        def rec(i):
            f = model.feature_index[i]
            if f < 0:
                return model.values[i]
            left, right = model.left[i], model.right[i]
            if f in subset:
                return rec(left) if x[f] <= model.threshold[i] else rec(right)
            cl, cr = model.cover[left], model.cover[right]
            return (cl * rec(left) + cr * rec(right)) / (cl + cr)
        total = total + rec(int(root))
    return total / model.n_trees if model.kind == "forest" else total


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_shap_matches_brute_force(kind):
    model = trees.from_rows(made_up_forest(), kind, ("a", "b", "c"))
    paths = explain.leaf_paths(model)
    xs = np.array([[0.0, 0.0, -1.0], [3.0, 2.0, 1.0], [1.0, 1.5, 0.0], [0.5, 9.0, 5.0]])
    phi = explain.shap_values(paths, xs)
    n = 3
    for r, x in enumerate(xs):
        for i in range(n):
            want = np.zeros(3)
            others = [j for j in range(n) if j != i]
            for k in range(n):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                    want += w * (expected_value(model, x, set(s) | {i}) - expected_value(model, x, set(s)))
            assert np.allclose(phi[r, i], want, atol=1e-12)
        assert np.allclose(paths.base + phi[r].sum(axis=0), trees.raw_output(model, x[None])[0], atol=1e-12)
    assert np.allclose(paths.base, expected_value(model, xs[0], set()), atol=1e-12)


@pytest.fixture(scope="module")
def fixed(spark, sf0001):
    nodes = read_table(spark, sf0001, "ensemble_nodes")
    vocab = encoding.Vocabulary.from_frame(read_table(spark, sf0001, "category_codes"))
    req = read_table(spark, sf0001, "scoring_requests")
    return nodes, vocab, req


def test_large_vocabulary(spark):
    values = [(f"v{i:05d}",) for i in range(25_000)]
    df = spark.createDataFrame(values, "ruang_perawatan string")
    vocab = encoding.Vocabulary.from_frame(encoding.fit_vocabulary(df, ("ruang_perawatan",)))
    coded = encoding.encode(df.limit(50), vocab, ("ruang_perawatan",))
    assert [tuple(r) for r in encoding.decode(coded, vocab, ("ruang_perawatan",)).collect()] == values[:50]


def test_missing_column_is_named(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "scoring_requests").drop("ruang_perawatan").write.parquet(f"{tmp_path}/scoring_requests.parquet")
    with pytest.raises(ValueError, match="ruang_perawatan"):
        read_table(spark, str(tmp_path), "scoring_requests")


def test_encode_decode_round_trip(spark, fixed):
    nodes, vocab, req = fixed
    codes = read_table(spark, "/".join([req.inputFiles()[0].rsplit("/", 1)[0]]), "category_codes")
    listed = codes.collect()
    df = spark.createDataFrame([(r.value,) for r in listed if r.feature == "ruang_perawatan"] + [(None,), ("Nowhere",)], "ruang_perawatan string")
    enc = encoding.encode(df, vocab, ("ruang_perawatan",))
    dec = encoding.decode(enc, vocab, ("ruang_perawatan",)).collect()
    values = [r.value for r in listed if r.feature == "ruang_perawatan"]
    assert [r.ruang_perawatan for r in dec] == values + ["-1", "-1"]


def test_fit_vocabulary_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), (None,)], "jenis_kelamin string")
    vocab = encoding.fit_vocabulary(df, ("jenis_kelamin",))
    got = {r.value: r.code for r in vocab.collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "nan": 3}
    enc = encoding.encode(spark.createDataFrame([("B",), ("a",), ("b",), ("z",)], "jenis_kelamin string"),
                          encoding.Vocabulary.from_frame(vocab), ("jenis_kelamin",))
    assert [r.jenis_kelamin for r in enc.collect()] == [0, 1, 2, -1]


def test_attributions_work_in_small_blocks():
    """Made-up leaves; blocks larger than a processor's cache take several times as long."""
    random = np.random.default_rng(1)
    low = random.random((250, 7))
    paths = explain.LeafPaths(random.random((250, 3)), low, low + 0.5, random.random((250, 7)), 7)
    rows = random.random((2000, 7))
    tracemalloc.start()
    found = explain.shap_values(paths, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000
    # attributions add up to the output of the leaves that a row reaches, less the base value
    reached = ((rows[:, None] > low) & (rows[:, None] <= low + 0.5)).all(axis=2)
    assert np.allclose(found.sum(axis=1), reached @ paths.values - paths.base)
