"""Stay classes, display names and percentage formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow import config


def stay_class(col: Column | str, upper_bounds: tuple[int, ...] = config.CLASS_UPPER_BOUNDS) -> Column:
    """Right-closed bins: <= first bound is 0, <= second is 1, above is 2; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, bound in enumerate(upper_bounds):
        expr = F.when(c <= bound, F.lit(i)) if expr is None else expr.when(c <= bound, F.lit(i))
    return expr.when(c.isNotNull(), F.lit(len(upper_bounds)))


def class_label(col: Column | str, names: tuple[str, ...] = config.CLASS_SHORT_NAMES) -> Column:
    """Class id to its display name; an unknown id gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), c.cast("int") + 1)


def as_percent(col: Column | str, digits: int = 1) -> Column:
    """Share times 100, rounded half-even to ``digits`` decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c * 100.0, digits)


def round_half_up(col: Column | str, digits: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits)
