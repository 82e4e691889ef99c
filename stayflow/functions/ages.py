"""Age text to years, as native expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.text import WHITESPACE_CLASS, strip_text

_PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _token(c: Column, unit: str) -> Column:
    # Digits of the first 'digits, optional whitespace, unit' match, any case.
    return F.regexp_extract(c, rf"(?i)([0-9]+){WHITESPACE_CLASS}*{unit}", 1)


def parse_age(col: Column | str, stripped: bool = False) -> Column:
    """'31 Th 4 Bl 13 Hr' to Th + Bl/12 + Hr/365 rounded half-up to 4 decimals.

    Tokens are optional and case-insensitive; each takes the digits of its first
    match. Without any token a plain unsigned decimal passes unrounded. Anything
    else ('31 Tahun', '?', 'nan', '1d', blank, null) gives null. Pass
    ``stripped=True`` when the text is already stripped.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not stripped:
        c = strip_text(c)
    th, bl, hr = _token(c, "th"), _token(c, "bl"), _token(c, "hr")
    has_token = (th != "") | (bl != "") | (hr != "")

    def num(tok: Column) -> Column:
        return F.coalesce(F.nullif(tok, F.lit("")).try_cast("double"), F.lit(0.0))

    from_tokens = F.round(num(th) + num(bl) / 12.0 + num(hr) / 365.0, 4)
    plain = F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))
    return F.when(has_token, from_tokens).otherwise(plain)


def parse_age_lenient(col: Column | str) -> Column:
    """Scoring-side age: as :func:`parse_age`, but unreadable text becomes 0.0."""
    return F.coalesce(parse_age(col), F.lit(0.0))


def age_imputed(col: Column | str) -> Column:
    """True when the scoring-side age had to fall back to 0.0."""
    return parse_age(col).isNull()


def age_from_parts(years: Column | str, months: Column | str, days: Column | str) -> Column:
    """Years + months/12 + days/365 rounded half-up to 4 decimals; null outside 0-120, 0-11, 0-30."""
    y = F.col(years) if isinstance(years, str) else years
    m = F.col(months) if isinstance(months, str) else months
    d = F.col(days) if isinstance(days, str) else days
    ok = y.between(0, 120) & m.between(0, 11) & d.between(0, 30)
    return F.when(ok, F.round(y.cast("double") + m.cast("double") / 12.0 + d.cast("double") / 365.0, 4))
