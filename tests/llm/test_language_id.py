import random

import pytest
from pyspark.sql import functions as F

from stayflow.llm.language_id import document_languages, language_of, learn_dictionaries

# Made-up vocabularies that share no words.
LANGUAGES = {"xa": "krun velto smirk brodan hulgem drast wolnik", "xb": "aliosa meraui noela suriao teomia viluea", "xc": "tzapk qotlix yaxmu chektz ixbal potzun"}


@pytest.fixture(scope="module")
def dictionaries(make_docs):
    pick = random.Random(1)
    rows = [(" ".join(pick.choices(w.split(), k=30)), lang, "web") for lang, w in LANGUAGES.items() for _ in range(40)]
    return learn_dictionaries(make_docs([*rows, (None, "xa", "web"), ("123 456", "xb", "web"), ("krun velto", None, "web")]))


def test_known_languages_are_recognised(make_docs, dictionaries):
    assert set(dictionaries) == set(LANGUAGES)
    texts = {lang: " ".join(reversed(w.split())) for lang, w in LANGUAGES.items()}
    long = " ".join([texts["xb"]] * 20_000)
    docs = make_docs([*texts.values(), long]).select("doc_id", language_of(F.col("text"), dictionaries).alias("f"))
    got = {r.doc_id: r.f for r in docs.collect()}
    assert [got[i].lang for i in range(4)] == [*texts, "xb"]
    assert all(f.accepted and 0 < f.score <= 1 for f in got.values())


def test_texts_without_letters_are_undetermined(make_docs, dictionaries):
    found = make_docs([None, "", "12 !?"]).select(language_of(F.col("text"), dictionaries).alias("f"))
    assert {(r.f.lang, r.f.score, r.f.accepted) for r in found.collect()} == {("und", 0.0, False)}


def test_nothing_learned(make_docs):
    found = make_docs(["krun"]).select(language_of(F.col("text"), learn_dictionaries(make_docs([]))).alias("f"))
    assert found.first().f.lang == "und"


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
