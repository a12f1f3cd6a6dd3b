"""Newest row per key.

``latest_per_key`` is an aggregate, not a window: ``max_by`` over a struct
ordering is computed partially on every map partition before the shuffle,
so a hot key (one product and warehouse holding a large share of readings)
reaches the reducer as one partial row per map task rather than as all its
rows. Exact copies of a row are harmless: whichever copy wins, the values
are the same, so callers may pass raw fact tables without de-duplicating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULL is its own key value): the row whose
    ``order`` tuple is greatest, compared left to right. ``columns`` are the
    columns returned (default: all of ``df``), keys first."""
    keys = list(keys)
    columns = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    value = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(value, ordering).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def newest_first(order: Sequence[str]) -> list[Column]:
    """Sort expressions for ``order`` descending, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in order]
