from itertools import product

import pytest
from pyspark.sql import functions as F

from stayflow.llm import clause_grammar
from stayflow.llm.toxicity import ARCS, Grammar, arcs_of, document_toxicity, fit_grammar, labelled_sample, toxicity

GRAMMAR = Grammar({"blork": 3.0}, (2.0, 3.0, 0.1, 0.5, 1.0), -2.0)


def arc(text):
    return {name: weight for name, weight in zip(ARCS, arcs_of(text, GRAMMAR.insults), strict=True) if weight}


def test_clauses_take_the_arc_of_their_words():
    assert arc("what a blorkish thing") == {"plain": 3.0}
    assert arc("you blork. nothing else") == {"aimed": 3.0}
    assert arc("this is not blork") == {"negated": 3.0}
    assert arc("someone said blork") == {"reported": 3.0}
    assert arc("xblork") == {}


# Sentences made up for the test; "blork" stands for any learned insult.
@pytest.mark.parametrize(("text", "expected"), [
    ("we will kill you; kill time, kill", {"threat": 1.0}),
    ("he killed you. she kills you", {"threat": 2.0}),
    ("he said he will kill you", {"reported": 1.0}),
    ("we will never kill you", {"negated": 1.0}),
    ("ich werde dich töten", {"threat": 1.0}),
    ("you kill a lot of time", {}),
    ("no blork here", {"negated": 3.0}),
    ("you can't be a blork", {"negated": 3.0}),
    ("you don\u2019t blork", {"negated": 3.0}),
    ("not now, as everybody here can see, you blork", {"aimed": 3.0}),
    ("what a blork you are, he wrote", {"reported": 3.0}),
])
def test_patterns_of_clauses(text, expected):
    assert arc(text) == expected


def rewritten(clause, machine):
    """Outputs of all accepted paths, one path at a time."""
    paths = [("", 0)]
    for letter in clause:
        paths = [(done + out, to) for done, state in paths for out, to in machine.arcs[state][letter]]
    return [done for done, state in paths if state in machine.final]


def test_composed_grammar_equals_its_transducers_one_after_another():
    for n in range(5):
        for letters in product(clause_grammar.WORDS, repeat=n):
            clause = "".join(letters)
            for machine in clause_grammar.steps():
                (clause,) = rewritten(clause, machine)
            expected = [(i, x) for i, x in enumerate(clause) if x in clause_grammar.EVENTS]
            assert clause_grammar.events_of("".join(letters)) == expected


def test_a_text_with_two_labels_is_toxic(make_docs):
    texts = make_docs(["zwarn", "zwarn", "fine"]).withColumn("toxic", (F.col("doc_id") == F.lit(0)).cast("int"))
    assert {r.text: r.toxic for r in labelled_sample(texts, 10).collect()}["zwarn"] == texts.agg(F.max("toxic")).first()[0]


def test_scores_of_odd_texts(make_docs):
    docs = make_docs(["blork", None, "", "fine", "fine " * 100_000 + "you blork"])
    score = [r.s for r in docs.select("doc_id", toxicity(F.col("text"), GRAMMAR).alias("s")).orderBy("doc_id").collect()]
    assert score[0] > 0.5 and score[4] > 0.5 and max(score[1:4]) < 0.5


def test_insults_are_learned_from_labels(make_docs, words):
    texts = [(f"{words[i % 90]} {words[(7 * i) % 90]} " + (f"zwarn{'aeiou'[i % 5]}" if i % 4 == 0 else words[i % 50]), "en", "web") for i in range(400)]
    labelled = make_docs([*texts, (None, "en", "web")]).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    grammar = fit_grammar(labelled)
    assert "zwarn" in grammar.insults
    scored = labelled.where("text is not null").select("toxic", (toxicity(F.col("text"), grammar) >= 0.5).alias("found"))
    assert scored.where("found <> (toxic = 1)").count() == 0
    assert fit_grammar(labelled.limit(0)).insults == {}


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    right = held_out.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()
    assert {r.toxic: r.share for r in right} == {0: pytest.approx(1, abs=0.02), 1: pytest.approx(1, abs=0.25)}
