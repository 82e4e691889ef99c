"""Text normalisation as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every character Python's str.strip() treats as whitespace: ASCII controls
# tab to carriage return, file/group/record/unit separators, space, next line,
# no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a literal set, for a non-regex trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text, case and null stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip every string column of ``df`` in one projection."""
    return df.select(
        *[
            strip_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def normalize_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Strip whitespace from column names, then apply ``renames``."""
    stripped = df.toDF(*[c.strip() for c in df.columns])
    present = {k: v for k, v in renames.items() if k in stripped.columns}
    return stripped.withColumnsRenamed(present)


def matches_anywhere(col: Column | str, text: str) -> Column:
    """True when ``text`` occurs anywhere in the value, any case; null is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).contains(text.lower()), F.lit(False))


def code_chapter(col: Column | str) -> Column:
    """ICD-10 chapter: upper-cased first character of the stripped code; empty gives null."""
    c = strip_text(F.col(col) if isinstance(col, str) else col)
    return F.nullif(F.upper(F.substring(c, 1, 1)), F.lit(""))
