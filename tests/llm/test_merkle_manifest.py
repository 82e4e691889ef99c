import hashlib

import pytest
from pyspark.sql import functions as F

from stayflow.llm.merkle_manifest import checked_copies, manifest, root_of


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(r, text):
    fields = (r.doc_id, r.source, r.lang, r.n_chars, text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def plain_tree(hashes):
    """Root and the siblings of every leaf, by climbing from each leaf."""
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    paths = []
    for i in range(len(hashes)):
        path = ""
        for level in levels[:-1]:
            run = i - i % 3
            path += "".join(h for j, h in enumerate(level[run : run + 3], run) if j != i)
            i //= 3
        paths.append(path)
    return levels[-1][0], paths


@pytest.fixture(scope="module")
def docs(make_docs):
    # one group of more than two rounds of blocks would be slow; 760 leaves span four blocks and two rounds
    texts = [(f"line {i}\nmore" if i % 3 else f"plain {i}", "en", "large") for i in range(760)]
    texts += [(None, None, None), ("", "de", None), ("a\nb", "de", "één"), ("x", None, "lone"), ("x", "en", "z1"), ("y", "en", "z2")]
    return make_docs(texts).withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))


def test_equals_a_tree_built_leaf_by_leaf(docs):
    rows = docs.collect()
    groups = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(r.source, []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r, r.text) for r in groups[s]]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    found = {r.doc_id: r for r in checked_copies(docs).collect()}
    assert len(found) == len(rows)
    for s, above in zip(order, upper, strict=True):
        for r, path in zip(groups[s], trees[s][1], strict=True):
            got = found[r.doc_id]
            assert (got.leaf, got.subroot, got.root) == (plain_leaf(r, r.text), trees[s][0], root)
            assert got.proof_sha256 == sha(path + above)
            assert got.verified == (r.text == r.received) and got.verified == (got.folded_root == root)


def test_proofs_hold_for_every_group_size(spark):
    sizes = [1, 2, 3, 4, 9, 10, 27, 28, 82, 243, 244, 245]
    leaves = spark.createDataFrame([(n, i, sha(f"{n} {i}")) for n in sizes for i in range(n)], "source int, doc_id int, leaf string")
    proved = manifest(leaves).withColumn("reached", root_of(F.col("leaf"), F.col("proof"))).collect()
    assert len(proved) == sum(sizes) and all(r.reached == r.root for r in proved)
    assert {r.source: r.subroot for r in proved} == {n: plain_tree([sha(f"{n} {i}") for i in range(n)])[0] for n in sizes}


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    leaves = spark.createDataFrame([(None, None, sha("a"), 1, "x")] * 5 + [("s", 7, sha("b"), 2, "y")],
                                   "source string, doc_id int, leaf string, root int, `a.place` string")
    rows = manifest(leaves).collect()
    assert len(rows) == 6 and {r["a.place"] for r in rows} == {"x", "y"} and len({r.root for r in rows}) == 1
    assert {r.subroot for r in rows if r.source == "s"} == {sha("b")}
    assert manifest(leaves.limit(0)).count() == 0
