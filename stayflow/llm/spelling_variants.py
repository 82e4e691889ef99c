"""Spelling variants: words one edit apart, grouped under the most frequent spelling.

Candidates come from pivotal grams. The bigrams of a word are ranked by how rare they are among all
words, and its three rarest are its prefix. Two of these that don't overlap, chosen to be as rare as possible, are its pivots. One
edit can't touch both pivots; so of two words one edit apart, one has a pivot that is left whole in
the other, and it belongs to the prefix there.

The position limits are strict, as one edit leaves much in place. It is either behind the shared bigram, and all
up to its end is equal, or before it, and all from its start is equal. What remains on the side of the edit
has two halves, of which one is equal again. Words meet on a key of the bigram with its equal side, the equal
half and both lengths, which few share even where a bigram is very common. The edit distance then decides.

Every join here is a merge join. Spark takes a table of many keys a word for as small as the file of words that it is
made from, and would otherwise send all of it through the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.llm.common import stored

LETTERS = r"A-Za-z\x{C0}-\x{FF}"
SHORTEST = 5
LEAST_COUNT = 3
PREFIX = 3
PIVOTS = 2


def words_of(text: Column, shortest: int = SHORTEST) -> Column:
    """The runs of Latin letters in a text that have ``shortest`` characters or more, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    # lower() would change accented capitals too; only words without them take that faster way
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(runs, lambda word: F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, upper, upper.lower())))


def rare_grams(word: str, counts: dict[str, int]) -> tuple[list[int], list[int]]:
    """Starts of a word's prefix bigrams, rarest first, and of its pivots, two of them that don't overlap.

    The pivots are found by dynamic programming from left to right: ``best[k]`` holds the
    choices of k bigrams so far, with their summed counts.
    """
    starts = range(len(word) - 1)
    prefix = heapq.nsmallest(PREFIX, starts, key=lambda i: (counts[word[i : i + 2]], word[i : i + 2], i))
    best: list[list[tuple[int, list[int]]]] = [[(0, [])]] + [[] for _ in range(PIVOTS)]
    for start in sorted(prefix):
        for k in range(PIVOTS, 0, -1):
            before = [(cost, chosen) for cost, chosen in best[k - 1] if not chosen or chosen[-1] + 2 <= start]
            if before:
                cost, chosen = min(before)
                best[k].append((cost + counts[word[start : start + 2]], [*chosen, start]))
    return prefix, min(best[PIVOTS])[1]


def _keys(word: Column, start: Column, is_pivot: bool) -> Column:
    """Keys under which a word meets those one edit away that share its bigram at ``start``."""
    length = F.char_length(word)
    keys = []
    for behind in (True, False):
        same = F.substring(word, F.lit(1), start + 2) if behind else F.substring(word, start + 1, length)
        rest = F.substring(word, start + 3, length) if behind else F.substring(word, F.lit(1), start)
        size = length - start - 2 if behind else start
        for longer in (-1, 0, 1):
            shorter = F.least(size, size + longer)
            half = F.floor(shorter / 2).cast("int")
            lengths = (length, length + longer) if is_pivot else (length + longer, length)
            for first in (True, False):
                equal = F.substring(rest, F.lit(1), half) if first else F.right(rest, shorter - half)
                keys.append(F.xxhash64(F.lit(behind), F.lit(first), *lengths, same, equal))
    return F.array_distinct(F.array(*keys))


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs ``word``, ``near`` of distinct words of four characters or more that are one edit apart."""
    pairs_of = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    # bigrams of Latin letters: some thousands at most
    counts = dict(words.select(F.explode(pairs_of).alias("gram")).groupBy("gram").count().toLocalIterator())

    @F.pandas_udf("prefix array<int>, pivots array<int>")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([rare_grams(w, counts) for w in batch], columns=["prefix", "pivots"])

    chosen = stored(words.select("word", grams("word").alias("grams")), "word-grams")
    pivots = chosen.select(F.col("word").alias("a"), F.explode("grams.pivots").alias("at"))
    prefixes = chosen.select(F.col("word").alias("b"), F.explode("grams.prefix").alias("at"))
    met = pivots.select("a", F.explode(_keys(F.col("a"), F.col("at"), True)).alias("key")).hint("merge").join(
        prefixes.select("b", F.explode(_keys(F.col("b"), F.col("at"), False)).alias("key")), "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return met.select(F.inline(both)).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the end of each chain of forms. Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.hint("merge").join(onward, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "word-roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def group_variants(counted: DataFrame, least_count: int = LEAST_COUNT, dominance: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``counted`` (``word``, ``n``) seen ``least_count`` times.

    ``form`` is the most frequent word one edit away (the first in code-point order on ties), if it is
    ``dominance`` times as frequent as the word itself, else null. ``root`` is the end of the chain of
    forms. Counts of a repeated word are added up. Null words, and those of fewer than five characters, are left out. An
    empty table gives an empty result.
    """
    words = counted.groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(
        (F.col("n") >= least_count) & (F.char_length("word") >= SHORTEST))
    words = stored(words, "words")
    near = near_words(words).hint("merge").join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    most = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n")).alias("most"))
    dominant = F.col("most.near_n") >= dominance * F.col("n")
    forms = stored(words.hint("merge").join(most, "word", "left").select(
        "word", F.when(dominant, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("most.near_n")).alias("form_n")), "word-forms")
    return forms.hint("merge").join(_last_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
