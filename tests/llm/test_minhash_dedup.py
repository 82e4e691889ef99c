import random
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from stayflow.llm.components import connected_components
from stayflow.llm.minhash_dedup import bag_signatures, document_near_duplicates, drop_near_duplicates, near_duplicate_classes
from stayflow.llm.shingles import shingle_bags


def bag(text):
    words = re.findall(r"\w+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_signatures_estimate_weighted_similarity(words):
    pick = random.Random(2)
    first = pick.choices(words, k=300)
    texts = [" ".join(first), " ".join(first[:200] + pick.choices(words, k=100)), " ".join(first * 3)]
    signatures = bag_signatures(*shingle_bags(texts), len(texts), 4000)
    for i in (1, 2):
        a, b = bag(texts[0]), bag(texts[i])
        assert np.mean(signatures[0] == signatures[i]) == pytest.approx((a & b).total() / (a | b).total(), abs=0.03)


def test_components(spark):
    links = [(i, i + 1) for i in range(100) if i % 10 != 9] + [(200, i) for i in range(201, 400)] + [(500, 500)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(i, i + 10)) for i in range(0, 100, 10)] + [list(range(200, 400))]


def test_classes_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    classes, bags = {}, []
    for doc in docs:
        own = bag(doc.text)
        near = {classes[i] for i, b in bags if own and 0.8 * max(own.total(), b.total()) <= min(own.total(), b.total())
                and (own & b).total() >= 0.8 * (own | b).total()}
        classes[doc.doc_id] = min(near, default=doc.doc_id)
        classes = {i: classes[doc.doc_id] if c in near else c for i, c in classes.items()}
        bags.append((doc.doc_id, own))
    rows = document_near_duplicates(spark, sf001).collect()
    assert {r.doc_id: r.class_id for r in rows} == classes
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_odd_rows(make_docs, words):
    text = " ".join(words)
    docs = make_docs([text, text.upper() + "!", None, "", "", "two words", "Two words.", text + " more"]).withColumnRenamed("lang", "text_key")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {0: 0, 1: 0, 7: 0, 5: 5, 6: 5}
    kept = drop_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_every_document_has_a_row(spark, make_docs, tmp_path):
    make_docs(["\u2764\ufe0f", "\u0301", "!?", None, "", "\u2764\ufe0f", "two words", "Two words"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_near_duplicates(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.class_id, r.kept) for r in rows) == [(i, i, True) for i in range(7)] + [(7, 6, False)]


def test_unrelated_texts_with_one_id_both_stay(make_docs, words):
    docs = make_docs([" ".join(words[:40]), " ".join(words[40:80]), " ".join(words[:40]), None]).withColumn("doc_id", F.lit(7))
    kept = [r.text for r in drop_near_duplicates(docs.union(docs)).collect()]
    assert sorted(kept, key=str) == sorted([" ".join(words[:40]), " ".join(words[40:80]), None, None], key=str)
