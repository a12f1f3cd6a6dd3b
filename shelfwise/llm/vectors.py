"""Vectors with whole-number components, and blocks of them that meet in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 8_192


def whole_numbers(vectors: DataFrame, *columns: Column, scale: int = 256) -> DataFrame:
    """(vec_id, vector, *columns) with each component x as floor(scale * x).
    Rows without an id, with a null or empty vector, or with a null or
    non-finite component are left out. Rows repeating a vec_id count once, the
    one with the smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    rows = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(vector, *columns)).alias("row")).select("vec_id", "row.*")


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table, all of one length, as rows."""
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def meet(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], dict], schema: str,
         home: bool | None = None) -> DataFrame:
    """Call ``search(queries, rows)`` on every block of queries with every block
    of rows whose vectors are equally long. Both sides are dealt by ``vec_id``,
    so each task holds two blocks whatever the tables' sizes.

    With ``home`` true each query meets one block only; with false, all others.
    """
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def everywhere(parts: int) -> Column:
        return F.sequence(F.lit(0), F.lit(parts - 1))

    own = F.array(dealt(blocks))
    visited = everywhere(blocks) if home is None else own if home else F.array_except(everywhere(blocks), own)
    length = F.size("vector").alias("length")
    sought = queries.select("*", length, dealt(query_blocks).alias("query_block"), F.explode(visited).alias("block"))
    held = rows.select("*", length, dealt(blocks).alias("block"), F.explode(everywhere(query_blocks)).alias("query_block"))
    types = {"long": pa.int64(), "int": pa.int32()}
    fields = pa.schema([(name, types[kind]) for name, kind in (part.split() for part in schema.split(", "))])

    def run(table: pa.Table) -> pa.Table:
        left, right = table.filter(table.column("sought")), table.filter(pc.invert(table.column("sought")))
        if not left.num_rows or not right.num_rows:
            return fields.empty_table()
        return pa.table(search(left, right), fields)

    both = sought.withColumn("sought", F.lit(True)).unionByName(held.withColumn("sought", F.lit(False)),
                                                                allowMissingColumns=True)
    return both.groupBy("length", "query_block", "block").applyInArrow(run, schema)
