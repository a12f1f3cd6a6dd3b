"""Collapsing stored copies of a row.

A fact row that landed twice is an exact copy with the same id. Comparing
the id alone is enough: the shuffle is keyed by a near-unique value, so it
stays balanced however skewed products or warehouses are, and Catalyst
prunes the columns the caller does not ask for before the exchange.

The shuffle comes first. Grouping before it would hold every row of a scanned
file in memory and drop next to none, as few ids repeat. After it, rows are
sorted by id and the first of each is kept: hash tables of nearly unique ids
take about three times the memory.

The number of partitions is given, as adaptive execution would otherwise merge
them until there are about as many as cores, and the rows a task sorts would grow
with the table from the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_per_id(df: DataFrame, id_col: str, columns: Sequence[str] = ()) -> DataFrame:
    """One row per ``id_col``; ``columns`` (the id is added) narrows the shuffle."""
    if columns:
        keep = [id_col] + [c for c in columns if c != id_col]
        df = df.select(*keep)
    first = Window.partitionBy(id_col).orderBy(id_col)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, id_col).withColumn("_copy", F.row_number().over(first)).filter("_copy = 1").drop("_copy")
