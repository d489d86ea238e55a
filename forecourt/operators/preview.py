"""Small ordered previews for audit reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows by ``order_by``; Spark runs this as a per-partition top-k.

    Strings order by their UTF-8 bytes and column names sort NULLs last.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*order).limit(n)

