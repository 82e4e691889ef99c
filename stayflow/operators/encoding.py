"""Category vocabularies: fit, encode, decode and report unseen values.

A vocabulary is a small table (feature, value, code). Encoding applies it as a
literal map lookup inside one projection, so scoring stays a narrow,
shuffle-free, code-generated stage. It holds the distinct category texts of a model,
never data that grows with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow import config


def fit_vocabulary(train: DataFrame, features: tuple[str, ...] = config.CATEGORY_FEATURES) -> DataFrame:
    """Each feature's distinct training values (null as 'nan'), coded 0.. in code-point order."""
    pairs = train.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit(config.NULL_CATEGORY_TEXT)).alias("value"))
                    for f in features
                ]
            )
        )
    ).distinct()
    code = F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1
    return pairs.select("feature", "value", code.cast("int").alias("code"))


class Vocabulary:
    """A collected vocabulary: per feature, value -> code and code -> value."""

    def __init__(self, entries: dict[str, dict[str, int]]):
        self.entries = entries

    @classmethod
    def from_frame(cls, vocab: DataFrame) -> "Vocabulary":
        entries: dict[str, dict[str, int]] = {}
        for r in vocab.select("feature", "value", "code").where("value is not null and code is not null").collect():
            entries.setdefault(r.feature, {})[r.value] = int(r.code)
        return cls(entries)

    def code_of(self, feature: str, col: Column) -> Column:
        """Code of the exact text; null or unlisted gives -1."""
        mapping = self.entries.get(feature, {})
        if not mapping:
            return F.lit(config.UNSEEN_CODE)
        lit_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
        return F.coalesce(F.try_element_at(lit_map, col), F.lit(config.UNSEEN_CODE))

    def value_of(self, feature: str, code: Column) -> Column:
        """Text of a code; -1 or an unlisted code shows as the code's text."""
        mapping = self.entries.get(feature, {})
        shown = code.cast("string")
        if not mapping:
            return shown
        lit_map = F.map_from_arrays(F.lit(list(mapping.values())), F.lit(list(mapping)))
        return F.coalesce(F.try_element_at(lit_map, code), shown)


def encode(df: DataFrame, vocab: Vocabulary, features: tuple[str, ...] = config.CATEGORY_FEATURES) -> DataFrame:
    """Replace each category column by its integer code (unseen -1)."""
    return df.withColumns({f: vocab.code_of(f, F.col(f)) for f in features})


def decode(df: DataFrame, vocab: Vocabulary, features: tuple[str, ...] = config.CATEGORY_FEATURES) -> DataFrame:
    """Replace each code column by its text; -1 shows as '-1'."""
    return df.withColumns({f: vocab.value_of(f, F.col(f)) for f in features})


def unseen_counts(df: DataFrame, vocab: Vocabulary, features: tuple[str, ...] = config.CATEGORY_FEATURES) -> DataFrame:
    """Per feature and raw value the vocabulary does not list (null included): rows carrying it."""
    structs = [
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), (vocab.code_of(f, F.col(f)) == config.UNSEEN_CODE).alias("unseen"))
        for f in features
    ]
    cells = df.select(F.inline(F.filter(F.array(*structs), lambda s: s["unseen"])))
    return cells.groupBy("feature", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
