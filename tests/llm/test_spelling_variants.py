import random

import pytest
from pyspark.sql import functions as F

from stayflow.llm.spelling_variants import group_variants, near_words, rare_grams, words_of


def one_edit_away(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return out - {word}


def brute_force(counts):
    letters = {c for w in counts for c in w}
    near = {w: sorted(one_edit_away(w, letters) & counts.keys()) for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnop"])
def test_equals_brute_force(spark, letters):
    draw = random.Random(len(letters))
    words = {"".join(draw.choices(letters, k=draw.choice([5, 6, 7, 8]))) for _ in range(60)}
    words |= {v for w in list(words) for v in draw.sample(sorted(one_edit_away(w, letters)), 4) if len(v) >= 5}
    counts = {w: draw.choice([3, 5, 6, 12, 30, 60]) for w in words}
    counted = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n long")
    assert set(map(tuple, group_variants(counted).collect())) == brute_force(counts)


def test_pivots_are_apart_and_as_rare_as_possible():
    counts = {"ab": 1, "bc": 2, "cd": 3, "de": 9}
    assert rare_grams("abcde", counts) == ([0, 1, 2], [0, 2])
    assert rare_grams("aaaaaaa", {"aa": 6}) == ([0, 1, 2], [0, 2])


def test_words_are_whole_runs_of_latin_letters(make_docs):
    docs = make_docs(["Apples, ÉCOLES a1pples2 école×s tiny", None, "", "x" * 50_000 + "Ā"])
    found = {r.doc_id: r.w for r in docs.select("doc_id", words_of(F.col("text")).alias("w")).collect()}
    assert found == {0: ["apples", "Écoles", "pples", "école×s"], 1: None, 2: [], 3: ["x" * 50_000]}


def test_odd_rows(spark):
    long = "q" * 30_000
    rows = [(None, 9), ("apple", 2), ("apple", 2), ("aple", 50), ("appla", 2), (long, 3), (long + "q", 7), ("grape", 4)]
    counted = spark.createDataFrame(rows, "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(counted).collect()}
    assert found == {"apple": (None, "apple", 4, 0, None), "grape": (None, "grape", 4, 0, None),
                     long: (long + "q", long + "q", 3, 1, 7), long + "q": (None, long + "q", 7, 1, None)}
    assert group_variants(counted.limit(0)).count() == 0 and near_words(counted.limit(0)).count() == 0


def test_keys_of_words_are_not_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([("apple", 4), ("aple", 50), ("grape", 4)], "word string, n long").write.parquet(str(tmp_path / "words"))
    near = near_words(spark.read.parquet(str(tmp_path / "words")))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert set(map(tuple, near.collect())) == {("apple", "aple"), ("aple", "apple")}
