"""Toxicity scoring with a weighted finite-state pattern grammar.

Words are first translated into classes: insults, harm, targets, negations and words of
reported speech. The composed transducers of ``clause_grammar`` then read the classes clause by clause and put each
insult or threat on one of five arcs: plain, aimed at somebody, negated, reported, or a threat. The weights of the arcs,
and the insults themselves, come from labelled texts, so a clause counts as much as such clauses
did there. Insults are learned as word beginnings and therefore match inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm import clause_grammar as clauses
from stayflow.llm.common import read_table, remainder_of_id

# Closed word classes of English, German, French and Spanish.
CLOSED_CLASSES = {
    clauses.OBJECT: "you your him her them",
    clauses.CLITIC: "dich dir euch ihn t te toi vous os lo los",
    clauses.SUBJECT: "he she they du ihr er sie tu il elle ils elles él ella usted ustedes vosotros",
    clauses.NEGATION: "no not never cannot without nicht kein keine keinen nie ohne n ne pas jamais aucun sans nunca jamás ningún sin",
    clauses.REPORTING: "said says say called calls wrote writes quoted sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó",
}
CLASSES = {word: letter for letter, words in CLOSED_CLASSES.items() for word in words.split()}
# Beginnings of verbs of harm; up to four letters of inflection may follow.
HARM = re.compile(r"\b(?:kill|hurt|destroy|murder|töt|verletz|vernicht|umbring|tuer|détrui|matar|destrui|destruy)[^\W\d_]{0,4}\b")
ARCS = ("plain", "aimed", "negated", "reported", "threat")
# Before labels say otherwise, negated events count little and reported ones half.
PRIOR = np.array([1.0, 1.2, 0.2, 0.5, 0.8])

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.;:!?\n]+")
STEM_LENGTHS = range(3, 11)
# Other words in a row beyond this number make no difference to the grammar.
LONGEST_GAP = max(clauses.OBJECT_WITHIN, clauses.NEGATION_REACH)


class Grammar(NamedTuple):
    """Insult weights by word beginning, arc weights in the order of ``ARCS``, and the bias."""

    insults: dict[str, float]
    arcs: tuple[float, ...]
    bias: float


def plain_lower(text: str) -> str:
    """``text`` in lower case, with straight apostrophes."""
    return text.lower().replace("\u2019", "'")


def words_of(text: str) -> list[str]:
    return WORD.findall(plain_lower(text))


def stems(words: set[str]) -> set[str]:
    """Every beginning of the words that may be learned as an insult."""
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def labelled_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` different texts with a label, chosen by hash; all of them where there are fewer.

    A text with different labels is toxic.
    """
    usable = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic is not null")
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)
    return usable.where(chosen).groupBy("text").agg(F.max("toxic").alias("toxic"))


def learn_insults(sample: DataFrame, least_texts: int = 3, explanations: int = 4) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds.

    Stems are chosen one after another, each for the most toxic texts that fewer than
    ``explanations`` earlier ones explain. A stem must be at least ten times as frequent among toxic
    texts as among others, and is not chosen beside a longer or shorter form of itself.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic in zip(frame.text, frame.toxic, strict=True):
                seen[int(toxic > 0)].update(stems(set(words_of(text))))
        terms = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"stem": terms, "toxic": [seen[1][t] for t in terms], "other": [seen[0][t] for t in terms]})

    totals = {int(r.toxic > 0): r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_texts, others = totals.get(1, 0), totals.get(0, 0)
    least_texts = max(least_texts, toxic_texts // 200)
    odds = F.log((F.col("toxic") + 0.5) / (toxic_texts + 1)) - F.log((F.col("other") + 0.5) / (others + 1))
    found = (
        sample.mapInPandas(count, "stem string, toxic long, other long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= least_texts) & (odds > np.log(10.0)))
        .select("stem", odds.alias("odds"))
    )
    weights = {r.stem: r.odds for r in found.toLocalIterator()}
    texts_of: dict[str, set[int]] = defaultdict(set)
    for i, row in enumerate(sample.where("toxic > 0").select("text").toLocalIterator()):
        for stem in stems(set(words_of(row.text))) & weights.keys():
            texts_of[stem].add(i)
    chosen: dict[str, float] = {}
    explained: Counter = Counter()
    while texts_of:
        best = max(texts_of, key=lambda s: (len(texts_of[s]) * weights[s], len(s), s))
        if len(texts_of[best]) < least_texts:
            break
        chosen[best] = weights[best]
        explained.update(texts_of[best])
        done = {i for i in texts_of[best] if explained[i] >= explanations}
        texts_of = {s: left for s, texts in texts_of.items()
                    if not s.startswith(best) and not best.startswith(s) and (left := texts - done)}
    return chosen


def class_of(word: str) -> str:
    """The closed class or harm that a word belongs to. Contracted words count by their negation, else by their first part."""
    if "'" in word:
        word = "not" if word.endswith("n't") else word.split("'")[0]
    return CLASSES.get(word) or (clauses.HARM if HARM.fullmatch(word) else clauses.OTHER)


def arcs_of(text: str, insults: dict[str, float]) -> list[float]:
    """Weight that a text puts on each arc: the log odds of its insults, and 1 for a threat."""
    total = dict.fromkeys(clauses.EVENTS, 0.0)
    lower = plain_lower(text)
    words = set(WORD.findall(lower))
    weight_of = {w: max(hits) for w in words if (hits := [insults[w[:n]] for n in STEM_LENGTHS if w[:n] in insults])}
    if not weight_of and not HARM.search(lower):
        return list(total.values())
    letter_of = {w: clauses.INSULT if w in weight_of else class_of(w) for w in words}
    for clause in CLAUSE.split(lower):
        letters, weights, gap = [], [], 0
        for word in WORD.findall(clause):
            letter = letter_of[word]
            gap = gap + 1 if letter == clauses.OTHER else 0
            if gap <= LONGEST_GAP:
                letters.append(letter)
                weights.append(weight_of.get(word, 1.0))
        if clauses.INSULT in letters or clauses.HARM in letters:
            for place, event in clauses.events_of("".join(letters)):
                total[event] += weights[place]
    return list(total.values())


def fit_grammar(labelled: DataFrame, sample_rows: int = 20_000) -> Grammar:
    """Learns insults and arc weights from columns ``text`` and ``toxic`` (0 or 1).

    The fit uses a bounded sample: about ``sample_rows`` different texts. Rows without a text or a
    label teach nothing, and repeated texts no more than one. Without toxic texts nothing is learned but the built-in threats and arcs.
    """
    sample = labelled_sample(labelled, sample_rows).cache()
    insults = learn_insults(sample)
    arcs = F.pandas_udf(lambda texts: pd.Series([arcs_of(t, insults) for t in texts]), "array<double>")
    rows = sample.select(arcs("text").alias("arcs"), "toxic").toPandas()
    sample.unpersist()
    x, y = np.array(rows.arcs.tolist(), dtype=float).reshape(-1, len(ARCS)), (rows.toxic > 0).to_numpy(dtype=float)
    weights, bias = PRIOR.copy(), -2.0
    for _ in range(500 if len(y) else 0):
        error = 1 / (1 + np.exp(-np.clip(np.log1p(x) @ weights + bias, -30, 30))) - y
        weights -= 0.5 * (np.log1p(x).T @ error / len(y) + 0.001 * (weights - PRIOR))
        bias -= 0.5 * error.mean()
    return Grammar(insults, tuple(weights.tolist()), min(float(bias), -1.0))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score from 0 to 1 of a text column; 0.5 or more means toxic.

    Null and empty texts score low, like texts without a match. Every row is scored by its text alone, repeated
    ones alike, and an empty table stays empty.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = np.log1p(np.array([arcs_of(t or "", grammar.insults) for t in texts], dtype=float).reshape(-1, len(ARCS)))
        return pd.Series(1 / (1 + np.exp(-np.clip(found @ np.array(grammar.arcs) + grammar.bias, -30, 30))))

    return score(text)


def learned_grammar(spark: SparkSession, folder: str) -> Grammar:
    """The grammar learned from four fifths of the labelled documents of a folder of tables."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(remainder_of_id(F.col("doc_id"), 5) != 0)
    return fit_grammar(read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the fold that was held out from learning."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", (remainder_of_id(F.col("doc_id"), 5) == 0).alias("held_out"),
                         toxicity(F.col("text"), learned_grammar(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return docs.where(toxicity(F.col("text"), learned_grammar(spark, folder)) < 0.5)
