import datetime as dt
import os
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.sources.tables import Tables
from shelfwise.streaming import stock as stream_stock
from shelfwise.streaming.seen import unseen, with_ids
from tests.oracle import rows_of_spark


def _land_in_parts(spark, source, folder, name, id_col, parts):
    """Copy a table into ``parts`` files in arrival (id) order."""
    df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(id_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        paths.append((os.path.join(path, src), f"{name}-{i:04d}.parquet"))
    return paths


def _land(paths, upto, landing):
    for src, name in paths[:upto]:
        dst = os.path.join(landing, name)
        if not os.path.exists(dst):
            os.link(src, dst)


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def _expected_alerts(spark, source):
    """Brute force: a reading alerts if no reading of its pair with a smaller
    id is newer, and it is low and of a known product."""
    t = Tables(spark, source)
    r = t.readings().join(t.products.select("product_id"), "product_id", "left_semi")
    a, b = r.alias("a"), r.alias("b")
    newer = a.join(b, (F.col("a.product_id") == F.col("b.product_id"))
                   & F.col("a.warehouse_id").eqNullSafe(F.col("b.warehouse_id"))
                   & (F.col("b.inventory_id") < F.col("a.inventory_id"))
                   & (F.col("b.created_at") > F.col("a.created_at")), "left_semi")
    return r.join(newer.select("inventory_id"), "inventory_id", "left_anti").filter("quantity <= 50")


def _land_row(spark, row, table, folder, landing, name):
    row.select(*table.columns).coalesce(1).write.parquet(folder)
    file = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.link(f"{folder}/{file}", f"{landing}/{name}")


def test_newest_on_arrival_across_id_spans(spark):
    """Made-up readings of one pair: times 5, 3, 5, 4, 6, 1 in id order, none seen before or 6 seen."""
    rows = [(i, 1, None, dt.datetime(2024, 1, day), None) for i, day in enumerate((5, 3, 5, 4, 6, 1))]
    readings = spark.createDataFrame(rows, "inventory_id long, product_id long, warehouse_id long, "
                                           "created_at timestamp, newest_at timestamp")
    ids = lambda df: sorted(r.inventory_id for r in stream_stock.newest_on_arrival(df, id_span=2).collect())
    assert ids(readings) == [0, 2, 4]
    assert ids(readings.withColumn("newest_at", F.lit(dt.datetime(2024, 1, 6)))) == [4]


def test_seen_ids_count_once_and_take_a_bit_each(spark):
    """Made-up ids around the ends of bitmaps, zero and below, in three batches with replays."""
    batches = [[1, 2, 8, 9, 32768], [2, 32768, 32769, 0, -5, 3, 3], [*range(1, 40000), -5, 0]]
    seen, known = None, set()
    for ids in batches:
        rows = spark.createDataFrame([(i, "x") for i in ids], "sale_id long, other string")
        fresh = unseen(rows, "sale_id", seen)
        assert sorted(r.sale_id for r in fresh.collect()) == sorted(set(ids) - known)
        changed, known = with_ids(seen, fresh, "sale_id").checkpoint(), known | set(ids)
        kept = [] if seen is None else [seen.join(changed, "bucket", "left_anti").select("bucket", "bits")]
        seen = reduce(DataFrame.unionByName, kept, changed.select("bucket", "bits")).checkpoint()
    bits = seen.agg(F.sum(F.bitmap_count("bits")), F.sum(F.length("bits"))).first()
    assert tuple(bits) == (len(known), 4096 * seen.count())


def _tables_in_folders(spark, root):
    """Small made-up tables, each a folder of two files."""
    day = dt.datetime(2024, 1, 1)
    body = '{"products": [{"id": %d, "title": "Lamp %d", "category": "home", "price": 9.5}]}'
    rows = {
        "products": [(i, f"Pen {i}", f"SKU{i}", "office", None, None, "pc", 3, day) for i in (1, 2)],
        "warehouse": [(1, "North", "Street 1", 1, day), (2, "South", "Street 2", None, day)],
        "warehouse_locations": [(1, "Oslo", day), (2, "Rome", day)],
        "inventory": [(1, 1, 1, 70, day), (2, 1, 1, 7, day + dt.timedelta(1)), (3, 2, 2, 5, day), (3, 2, 2, 5, day)],
        "product_sales": [(i, 1 + i % 2, 1, day.date(), i, day, Decimal(2), Decimal(2 * i)) for i in (1, 2, 3, 3)],
        "catalog_responses": [(i, day, 200, body % (i, i)) for i in (1, 2)]}
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root
