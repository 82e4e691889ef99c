"""Language identification by compression.

A text compresses best with a dictionary of its own language. One Zstandard raw-content
dictionary per language is filled from a bounded sample of labelled texts; a text is then
compressed once per dictionary and takes the language of the smallest output. Only lower-case
words are compressed, each once in a piece of a text, and long texts go piece by piece: so the
dictionary does the work, not the text's own repetitions, its capitals or its punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.common import read_table, remainder_of_id

UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"
WORD = re.compile(r"[^\W\d_]+")
PIECE_WORDS = 800


def learn_dictionaries(labelled: DataFrame, excerpts: int = 256, excerpt_chars: int = 1024) -> dict[str, bytes]:
    """Raw dictionary content per language, from columns ``text`` and ``lang``.

    The sample is bounded: per language, at most ``excerpts`` texts (one per hash slot) give
    ``excerpt_chars`` characters each. Null or letterless texts and null languages teach nothing.
    """
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    order = F.xxhash64("text")
    sample = (
        usable.groupBy("lang", F.pmod(order, F.lit(excerpts)).alias("slot"))
        .agg(F.min_by(F.substring("text", 1, excerpt_chars), order).alias("excerpt"))
        .orderBy("lang", "slot")
    )
    content: dict[str, list[str]] = {}
    for row in sample.toLocalIterator():
        content.setdefault(row.lang, []).append(row.excerpt)
    return {lang: b" ".join(p for part in parts for p in _pieces(part)) for lang, parts in content.items()}


def language_of(text: Column, dictionaries: dict[str, bytes], least_margin: float = 0.005) -> Column:
    """Struct ``lang``, ``score``, ``accepted`` for a text column.

    ``score`` is the share by which the best output is smaller than the second best (0 to 1;
    1 when only one language is known). ``accepted`` is false when that margin is below
    ``least_margin``. Null, empty and letterless texts are ``und`` with score 0, as is every text
    when no language was learned. Equal sizes go to the first language in name order.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionaries[n], dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                level=3, write_content_size=False, write_dict_id=False,
            )
            for n in names
        ]
        for texts in batches:
            yield pd.DataFrame([_smallest(t, names, coders, least_margin) for t in texts],
                               columns=["lang", "score", "accepted"])

    known = text.rlike(HAS_LETTER) & F.lit(bool(names))
    return classify(F.when(known, text))


def _pieces(text: str) -> list[bytes]:
    words = WORD.findall(text.lower())
    return [" ".join(dict.fromkeys(words[i : i + PIECE_WORDS])).encode() for i in range(0, len(words), PIECE_WORDS)]


def _smallest(text: str | None, names: list[str], coders: list, least_margin: float) -> tuple[str, float, bool]:
    if text is None:
        return UNDETERMINED, 0.0, False
    pieces = _pieces(text)
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), n) for c, n in zip(coders, names, strict=True))
    margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], margin, margin >= least_margin


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder_of_id(F.col("doc_id"), 4) == 2
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
