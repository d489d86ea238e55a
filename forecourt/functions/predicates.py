"""Three-valued validity predicates kept on rows as quality flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions._util import as_col


def is_valid_pricing(cost, price) -> Column:
    """Cost and price are positive and price covers cost.

    False if any known part is false; NULL if none is false and one is unknown.
    """
    cost, price = as_col(cost), as_col(price)
    return (cost > 0) & (price > 0) & (price >= cost)


def sign_flag(*cols, allow_zero: bool = False) -> Column:
    """Every column is positive (or non-negative with ``allow_zero``)."""
    out = None
    for c in cols:
        p = as_col(c) >= 0 if allow_zero else as_col(c) > 0
        out = p if out is None else out & p
    return out


def correct_status(recorded, has_event, done: str = "sold", fallback: str = "in_stock") -> tuple[Column, Column]:
    """Status corrected by whether the event happened, and whether the record agreed.

    A real event forces ``done``; ``done`` without an event reverts to
    ``fallback``; anything else is kept. The second column compares
    "recorded as done" with "has the event" and is NULL when recorded is NULL.
    """
    recorded, has_event = as_col(recorded), as_col(has_event)
    corrected = F.when(has_event, F.lit(done)).when(recorded == done, F.lit(fallback)).otherwise(recorded)
    matches = (recorded == done) == has_event
    return corrected, matches
