"""Keeping the rows of a frame that meet a condition computed on them.

A plain ``filter`` on a column derived by a long expression (a decoded and
validated body) is pushed by the optimizer below the projection that
computes it, and the whole derivation is then evaluated twice per row or,
when it is built in stages, once per reference. Selecting the rows through
a generator instead keeps the derivation in one projection, evaluated once
per row: each row becomes an array holding itself or nothing, and
``inline`` expands it. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` is true (NULL counts as false)."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    kept = F.filter(F.array(row), lambda _r: F.coalesce(condition, F.lit(False)))
    return df.select(F.inline(kept))
