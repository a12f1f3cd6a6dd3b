"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables with at most this many rows may be broadcast.
BROADCAST_ROWS = 200_000

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
               "array<long>": pa.list_(pa.int64())}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def utf8(column: pa.Array) -> list[bytes | None]:
    """The strings of an Arrow column as UTF-8 bytes, nulls kept."""
    return column.cast(pa.binary()).to_pylist()


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose `column` values hold about `size` bytes.
    A longer value makes a run of its own."""
    values = batch.column(column)
    lengths = values.cast(pa.binary()) if pa.types.is_string(values.type) else values
    first, held = 0, 0
    for row, value in enumerate(lengths):
        length = value.as_buffer().size if value.is_valid else 0
        if held and held + length > size:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += length
    if first < batch.num_rows:
        yield batch.slice(first)


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
                by: str | None = None, size: int = 1 << 20) -> DataFrame:
    """Apply `function` to the Arrow batches of `df`. It returns the columns
    named in `schema`, as Arrow arrays or sequences. With `by`, batches are
    first cut to about `size` bytes of that text column."""
    columns = [part.split() for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, by, size) if by else [whole]:
                if batch.num_rows:
                    out = function(batch)
                    yield pa.RecordBatch.from_arrays(
                        [out[n].cast(ARROW_TYPES[t]) if isinstance(out[n], pa.Array) else pa.array(out[n], ARROW_TYPES[t])
                         for n, t in columns], [n for n, _ in columns])

    return df.mapInArrow(run, schema)


def sized_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most `rows` rows.
    Larger ones are left to a shuffled join, whose skew Spark splits."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
