"""Ids already counted, one bit each.

Ids are numbered upwards, so a bitmap of 4 KB stands for 32,768 of them. A
stream that keeps bitmaps instead of a state row per id can remember every id
for as long as it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Key and value columns of a table of bitmaps.
SEEN_IDS = (("bucket",), ("bits",))


def unseen(rows: DataFrame, id_col: str, seen: DataFrame | None) -> DataFrame:
    """The ``rows`` whose id is not in ``seen``, each id once."""
    once = rows.dropDuplicates([id_col])
    if seen is None:
        return once
    placed = (once.withColumn("_bucket", F.bitmap_bucket_number(id_col))
              .withColumn("_at", F.bitmap_bit_position(id_col).cast("int")))
    joined = placed.join(seen.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits")), "_bucket", "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, _at div 8 + 1, 1)")), 16, 10).cast("int")
    bit = F.getbit(byte, F.col("_at") % 8)
    return joined.filter(F.col("_bits").isNull() | (bit == 0)).select(*once.columns)


def with_ids(seen: DataFrame | None, rows: DataFrame, id_col: str) -> DataFrame:
    """The bitmaps that the ids of ``rows`` change, with these ids added."""
    new = (rows.filter(F.col(id_col).isNotNull()).groupBy(F.bitmap_bucket_number(id_col).alias("bucket"))
           .agg(F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("bits")))
    if seen is None:
        return new
    touched = seen.select("bucket", "bits").join(new.select("bucket"), "bucket", "left_semi")
    return new.unionByName(touched).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
