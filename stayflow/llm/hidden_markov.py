"""A hidden Markov language model trained and applied at the scale of the corpus.

A latent state follows every text word by word and makes some kinds of words likelier. A frequent
word is a kind of its own, others share the kind of their ending, and within its kind a word has the
probability that its count in the corpus gives it. The logarithm of a text's probability is thus
its score by word counts, plus what the states know about the order of the kinds.

Word counts are aggregated over all training texts. Every pass of Baum-Welch training runs over
all of them too: each task adds up the expected transitions and emissions of its texts, and only
these sums, as large as the model, reach the driver. Counts of rare words are joined to the texts
that use them; the bounded set of the most frequent words is sent to the tasks instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.common import read_table, remainder_of_id, stored

# Stands for the end of a text; no word holds a space.
END = b" "
FREQUENT, OWN_KINDS, ENDINGS = 1 << 17, 4096, 1021
PIECE = 512
COUNTS_AT_ONCE = 1_000_000


class Model(NamedTuple):
    """Probabilities of the first state, of the next state by state, and of each kind by state (kinds in rows)."""

    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def ending_kind(word: bytes, own_kinds: int = OWN_KINDS) -> int:
    """The kind of a word that has none of its own."""
    return own_kinds + int.from_bytes(word[-2:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame.text:
                seen.update(words_of(text))
                if len(seen) > COUNTS_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> pd.DataFrame:
    """Up to ``most`` of the most frequent words with their counts, most frequent first.

    Words are taken down to the least count at which they are not too many yet, in steps of 2 percent. Only they
    and the numbers of words per step reach the driver.
    """
    step = F.floor(F.log("n") * 50)
    steps = counts.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    taken = steps[steps["count"].cumsum() <= most]
    least = int(taken.step.min()) if len(taken) else 0
    words = counts.where((step >= least) & F.lit(len(taken) > 0)).toPandas()
    return words.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


class Frequent(dict):
    """Numbers of the frequent words; -1 for all others."""

    def __missing__(self, word: bytes) -> int:
        return -1


def encode_texts(docs: DataFrame, frequent: pd.DataFrame, own_kinds: int = OWN_KINDS) -> DataFrame:
    """Adds ``kinds`` (16-bit numbers), ``n_tokens``, the ``rare`` words, and log counts and number of the frequent ones."""
    words, logs = frequent.word.tolist(), np.append(np.log10(frequent.n.to_numpy() + 0.5), 0.0)
    kind_of = np.array([i if i < own_kinds else ending_kind(w, own_kinds) for i, w in enumerate(words)] + [0], np.int16)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = Frequent((w, i) for i, w in enumerate(words))
        for frame in frames:
            rows = []
            for text in frame.text:
                own = words_of(text)
                found = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
                kinds, places = kind_of[found], np.flatnonzero(found < 0)
                rare = [own[i] for i in places]
                kinds[places] = [ending_kind(w, own_kinds) for w in rare]
                rows.append((kinds.tobytes(), len(own), rare, logs[found].sum(), len(own) - len(rare)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            added = dict(zip(("kinds", "n_tokens", "rare", "frequent_log", "frequent_known"), columns, strict=True))
            yield frame.drop(columns="text").assign(**added)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInPandas(encode, f"{kept}, kinds binary, n_tokens long, rare array<binary>, frequent_log double, frequent_known long")


class Sequences:
    """A batch of number sequences, longest first, to be walked in step."""

    def __init__(self, values: np.ndarray, begins: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.values, self.begins, lengths = values, begins[self.order], lengths[self.order]
        self.steps = int(lengths[0]) if len(lengths) else 0
        self.alive = len(lengths) - np.searchsorted(lengths[::-1], np.arange(self.steps), "right")

    def at(self, step: int) -> np.ndarray:
        """The numbers at one step, of the sequences that are that long."""
        return self.values[self.begins[: self.alive[step]] + step]


def log_likelihoods(kinds: list[bytes], model: Model) -> np.ndarray:
    """Log10 probabilities of whole sequences of kinds, by the scaled forward recursion."""
    lengths = np.array([len(k) // 2 for k in kinds], np.int64)
    batch = Sequences(np.frombuffer(b"".join(kinds), np.int16), np.cumsum(lengths) - lengths, lengths)
    total, state = np.zeros(len(kinds)), np.tile(model.start, (len(kinds), 1))
    for step in range(batch.steps):
        n = batch.alive[step]
        state = (state[:n] @ model.follow if step else state) * model.emit[batch.at(step)]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(kinds))
    out[batch.order] = total
    return out


def expected_counts(kinds: list[bytes], model: Model) -> Model:
    """Expected first states, transitions and emissions of a batch.

    Texts of more than ``PIECE`` tokens are taken in pieces. A piece that continues a text may begin in any
    state and says nothing about first states.
    """
    lengths = np.array([len(k) // 2 for k in kinds], np.int64)
    pieces = -(-lengths // PIECE)
    skipped = PIECE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    begins = np.repeat(np.cumsum(lengths) - lengths, pieces) + skipped
    batch = Sequences(np.frombuffer(b"".join(kinds), np.int16), begins, np.minimum(np.repeat(lengths, pieces) - skipped, PIECE))
    first = skipped[batch.order] == 0
    forward, scales, state = [], [], np.where(first[:, None], model.start, 1 / len(model.start))
    for step in range(batch.steps):
        state = (state[: batch.alive[step]] @ model.follow if step else state) * model.emit[batch.at(step)]
        scales.append(state.sum(axis=1, keepdims=True))
        state = state / scales[-1]
        forward.append(state)
    follow, posterior = np.zeros_like(model.follow), [np.empty(0)] * batch.steps
    backward = np.ones((len(begins), len(model.start)))
    for step in reversed(range(batch.steps)):
        n = batch.alive[step]
        posterior[step] = forward[step] * backward[:n]
        if step:
            ahead = model.emit[batch.at(step)] * backward[:n] / scales[step]
            follow += forward[step - 1][:n].T @ ahead
            backward[:n] = ahead @ model.follow.T
    seen, weight = np.concatenate([batch.at(step) for step in range(batch.steps)]), np.concatenate(posterior)
    emit = np.stack([np.bincount(seen, weight[:, s], len(model.emit)) for s in range(len(model.start))], axis=1)
    return Model(posterior[0][first].sum(axis=0), follow * model.follow, emit)


def train(encoded: DataFrame, share: np.ndarray, states: int = 8, passes: int = 6, seed: int = 11) -> Model:
    """Baum-Welch training on the column ``kinds``; ``share`` is the probability of each kind in the corpus."""
    random = np.random.default_rng(seed)
    emit = share[:, None] * random.lognormal(0, 0.5, (len(share), states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.05 / states) + 0.95 * np.eye(states), emit / emit.sum(axis=0))
    sizes = [states, states * states, states * len(share)]
    for _ in range(passes):

        def count(frames: Iterator[pd.DataFrame], model: Model = model) -> Iterator[pd.DataFrame]:
            total = np.zeros(sum(sizes))
            for frame in frames:
                for i in range(0, len(frame), 1000):
                    total += np.concatenate([x.ravel() for x in expected_counts(frame.kinds[i : i + 1000].tolist(), model)])
            yield pd.DataFrame({"place": np.flatnonzero(total), "n": total[total != 0]})

        sums = encoded.select("kinds").mapInPandas(count, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(sum(sizes))
        total[sums.place] = sums.n
        start, follow, emit = np.split(total, np.cumsum(sizes)[:2])
        # A little of the corpus-wide shares keeps every kind possible in every state.
        start, follow, emit = start + 0.1, follow.reshape(states, -1) + 0.1, emit.reshape(-1, states) + 100 * share[:, None]
        model = Model(start / start.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, training: str = "training", own_kinds: int = OWN_KINDS) -> DataFrame:
    """Scores the column ``text`` of every row, learning from rows whose boolean column ``training`` is true.

    Returns the other columns with ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with half a count added to each) and ``score``, the model's log10
    probability of the text. Null and empty texts consist of an end only. Repeated rows are each
    scored. Without training texts every word has probability 1 by counts. Columns with the names added here
    must not exist. ``own_kinds``, at most 30,000, is how many of the most frequent words the states tell apart singly.
    """
    counts = stored(count_words(docs.where(training)), "word-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    unit = tokens + 0.5 * (words + 1)
    frequent = frequent_words(counts)
    encoded = stored(encode_texts(docs, frequent, own_kinds).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")

    own = {w: i for i, w in enumerate(frequent.word[:own_kinds])}
    kind = F.pandas_udf(lambda ws: pd.Series([own[w] if w in own else ending_kind(w, own_kinds) for w in ws], dtype="int32"), "int")
    by_kind = counts.groupBy(kind("word").alias("kind")).agg(F.sum(F.col("n") + 0.5).alias("n")).toPandas()
    mass = np.full(own_kinds + ENDINGS, 0.5)
    mass[by_kind.kind] = by_kind.n + np.where(by_kind.kind < own_kinds, 0, 0.5)
    model = train(encoded.where(training), mass / mass.sum())
    log_mass = np.log10(mass / unit)

    @F.pandas_udf("double")
    def order_log(texts: pd.Series) -> pd.Series:
        by_counts = [log_mass[np.frombuffer(k, np.int16)].sum() for k in texts]
        return pd.Series(log_likelihoods(texts.tolist(), model) - by_counts)

    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known"))
    scored = encoded.withColumn("order_log", order_log("kinds")).drop("kinds", "rare").join(rare, "row", "left")
    base = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(unit))
    return scored.select(*[c for c in docs.columns if c != "text"], "n_tokens", (F.col("frequent_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                         F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("order_log")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document, learned from four fifths of them."""
    held_out = remainder_of_id(F.col("doc_id"), 5) == 1
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text", (~held_out).alias("training"))
    return score_texts(docs).drop("training")
