"""Set-based load steps for dimension and bridge tables.

* ``insert_if_absent``: rows of a batch whose key is not stored yet; within
  the batch the first row of a key (in the given order) wins. The first row
  per key is a partial ``min_by`` aggregate, so a key repeated many times in
  a batch does not gather in one task.
* ``unique_violations``: key values that would be stored twice.
* ``assign_keys``: new surrogate ids after the highest stored one, in a
  total order, and one shared load time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import rank_with_prefix


def insert_if_absent(existing: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Batch rows to insert: key not already stored, first in the batch by
    ``order``. A key with a NULL equals no other, so all such rows are inserted."""
    keys = list(keys)
    rows = batch.dropna(subset=keys)
    unnamed = batch.filter(reduce(Column.__or__, [F.col(k).isNull() for k in keys]))
    others = [c for c in rows.columns if c not in keys]
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    first = first.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    fresh = first.join(existing.select(*keys).dropna().distinct(), keys, "left_anti")
    return fresh.select(*batch.columns).unionByName(unnamed)


def unique_violations(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (non-NULL) held by more than one row of ``existing`` and
    ``batch`` together, with how many rows hold them."""
    keys = list(keys)
    both = existing.select(*keys).unionByName(batch.select(*keys)).dropna()
    counts = both.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.filter(F.col("rows") > 1)


def assign_keys(existing: DataFrame, batch: DataFrame, id_col: str, order: Sequence[str],
                load_ts=None, ts_col: str = "created_at") -> DataFrame:
    """``batch`` with ``id_col`` numbered after the highest stored id in
    ``order`` (a total order) and, when ``load_ts`` is given, ``ts_col`` set to it."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    ranked = rank_with_prefix(batch.drop(id_col) if id_col in batch.columns else batch,
                              [F.col(c).asc() for c in order])
    out = ranked.withColumn(id_col, (top + F.col("position")).cast("bigint")).drop("position", "row_total")
    if load_ts is not None:
        out = out.withColumn(ts_col, F.lit(load_ts))
    return out
