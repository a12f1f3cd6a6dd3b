"""The stock mart kept up to date as loads are stored, without reading old facts.

What the mart needs of a product and warehouse pair is small: its latest
reading and its summed sales. Each refresh takes these partial results of the
new loads only, merges them with the stored ones, and publishes the mart rows of
the pairs that changed; all others stay as they were. Readings and sales that
arrive late merge like any others, because a latest reading and a sum do not
depend on the order of arrival.

Partial results and mart rows are batches of ``shelfwise.sources.commits`` and
become visible together. Every ``WHOLE``-th refresh writes both in full, so
readers never need more than the batches since then.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans import stock
from shelfwise.plans.stock import CURRENT_STOCK_COLUMNS, PAIR
from shelfwise.plans.store_load import added_rows, store_loads, stored_tables, watch_ids
from shelfwise.session import checkpoint_dir, stored_once
from shelfwise.sources.commits import commit, committed, new_batch, read_files
from shelfwise.sources.tables import Tables

#: Refreshes between full copies.
WHOLE = 50

#: A mart row belongs to the pair that was read, or to a product never stocked.
ROW_KEY = ("product_id", "read_warehouse_id", "stocked")


def pair_partials(readings: DataFrame, sales: DataFrame) -> DataFrame:
    """Per pair, the latest reading and the sums of its sales, NULL without any."""
    latest = F.struct("created_at", "inventory_id", "quantity")
    return merged(readings.select(*PAIR, latest.alias("latest")).unionByName(
        sales.select(*PAIR, F.col("units_sold").cast("long").alias("units"),
                     F.col("total_revenue").cast("decimal(20,2)").alias("revenue")), allowMissingColumns=True))


def merged(partials: DataFrame, *more: Column) -> DataFrame:
    """Partial results of the same pairs made one."""
    return partials.groupBy(*PAIR).agg(
        F.max("latest").alias("latest"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), *more)


def _live(spark, mart: str, name: str) -> DataFrame | None:
    """Rows of all batches since the last full copy, with their batch's ``number``."""
    log = committed(spark, mart)
    if log is None:
        return None
    start, last = log.agg(F.max(F.when(F.col("whole") == 1, F.col("number"))), F.max("number")).first()
    # naming the last batch, too, keeps Spark from taking this for a later read of the same folders
    batches = log.filter(F.col("number").between(start, last)).select("batch", "number")
    return read_files(spark, f"{mart}/{name}").join(batches, "batch").drop("batch")


def _newest_rows(rows: DataFrame, columns: Sequence[str] = CURRENT_STOCK_COLUMNS) -> DataFrame:
    """The newest row of each key, unless a later batch removed it."""
    newest = rows.groupBy(*ROW_KEY).agg(F.max_by(F.struct("removed", *[
        F.col(c).alias(f"_{c}") for c in columns]), "number").alias("r")).filter("NOT r.removed")
    return newest.select("read_warehouse_id", "stocked", *[F.col(f"r._{c}").alias(c) for c in columns])


def _rows_of(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """The newest mart rows of ``pairs`` alone: the others are dropped before any is compared."""
    return _newest_rows(rows.join(pairs, ["product_id", "read_warehouse_id"], "left_semi"),
                        ("product_id", *columns)).drop("stocked")


def refreshed_stock(spark, root: str) -> DataFrame:
    """The published mart: the columns of ``current_stock``, and ``read_warehouse_id``,
    the warehouse as the reading names it."""
    return _newest_rows(_live(spark, f"{root}/stock", "rows")).drop("stocked")


def _mart_rows(t: Tables, partials: DataFrame) -> DataFrame:
    """Mart rows of the pairs in ``partials`` that have a reading."""
    warehouses = stock.located_warehouses(t)
    known = F.col("warehouse_id").isNotNull()
    pairs = partials.filter(F.col("latest").isNotNull()).withColumnRenamed("warehouse_id", "read_warehouse_id")
    joined = (pairs.join(t.products.drop("created_at"), "product_id")
              .join(warehouses, F.col("read_warehouse_id") == F.col("warehouse_id"), "left"))
    return joined.select(
        "product_id", "product_name", "cost_price", "category", "selling_price", "latest.quantity", "warehouse_id",
        "warehouse_name", "warehouse_address", "location_name", F.when(known, F.col("units")).alias("total_units_sold"),
        F.when(known, F.col("revenue")).alias("total_revenue"), F.col("latest.created_at").alias("inventory_created_at"),
        "read_warehouse_id", F.lit(True).alias("stocked"), F.lit(False).alias("removed"))


def _never_stocked(products: DataFrame, partials: DataFrame) -> DataFrame:
    """The padded mart row of each product without a reading."""
    stocked = partials.filter(F.col("latest").isNotNull()).select("product_id").distinct()
    return products.join(stocked, "product_id", "left_anti").select(
        *[c for c in CURRENT_STOCK_COLUMNS if c in products.columns and not c.startswith("warehouse")],
        F.lit(False).alias("stocked"), F.lit(False).alias("removed"))


def refresh_stock(base: Tables, root: str) -> dict[str, dict[str, int | None]]:
    """Bring the published mart up to date with the loads stored under
    ``root``. The first call builds it from ``base``, the tables before any
    load, and returns the highest ids in the fact tables, which were read for it.
    With no new loads nothing is written."""
    spark, mart, ids = base.spark, f"{root}/stock", {}
    checkpoint_dir(spark)
    loads, log = committed(spark, root), committed(spark, mart)
    if log is None:
        readings, reading_ids = watch_ids(base.inventory, "inventory")
        sales, sale_ids = watch_ids(base.sales("product_id", "warehouse_id", "units_sold", "total_revenue"), "product_sales")
        partials = pair_partials(readings, sales).checkpoint()
        ids = {"inventory": reading_ids.get, "product_sales": sale_ids.get}
        rows = _mart_rows(base, partials).unionByName(_never_stocked(base.products, partials), allowMissingColumns=True)
        _publish(spark, mart, partials, rows, loads=0, whole=1)
        log = committed(spark, mart)
    seen, refreshes = log.agg(F.max("loads"), F.max("number")).first()
    last = loads.agg(F.max("number")).first()[0] if loads is not None else 0
    if last == seen:
        return ids
    t = stored_tables(base, root)
    new = loads.filter(F.col("number") > seen).select("batch")
    added = {name: read_files(spark, f"{root}/{name}").join(new, "batch", "left_semi")
             for name in ("inventory", "product_sales", "products")}
    delta = pair_partials(added["inventory"], added["product_sales"]).checkpoint()
    whole = (refreshes + 1) % WHOLE == 0
    stored = _live(spark, mart, "partials").drop("number")
    if not whole:  # only pairs that the new loads touch can change
        pairs = delta.select(*[F.col(c).alias(f"new_{c}") for c in PAIR])
        stored = stored.join(pairs, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in PAIR]),
                             "left_semi")
    both = merged(stored.withColumn("touched", F.lit(False)).unionByName(delta.withColumn("touched", F.lit(True))),
                  F.max("touched").alias("touched")).checkpoint()
    changed = both.filter("touched").drop("touched")
    no_longer = delta.filter(F.col("latest").isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", F.lit(False).alias("stocked"), F.lit(True).alias("removed")).distinct()
    rows = _mart_rows(t, changed).unionByName(_never_stocked(added["products"], delta), allowMissingColumns=True)
    rows = rows.unionByName(no_longer, allowMissingColumns=True)
    if whole:
        everything = _live(spark, mart, "rows").unionByName(rows.withColumn("number", F.lit(refreshes + 1)))
        rows, delta = _newest_rows(everything).withColumn("removed", F.lit(False)), both.drop("touched")
    _publish(spark, mart, delta, rows, loads=last, whole=int(whole))
    return ids


def _publish(spark, mart: str, partials: DataFrame, rows: DataFrame, **values: int) -> None:
    batch = new_batch()
    partials.write.parquet(f"{mart}/partials/batch={batch}")
    rows.write.parquet(f"{mart}/rows/batch={batch}")
    commit(spark, mart, batch, **values)


def store_and_refresh(loads: DataFrame, base: Tables, root: str) -> DataFrame:
    """One whole cycle: store the waiting loads, refresh the mart, and report
    each known pair that stored readings or sales touched, with its quantity
    before and its stock and sales after."""
    spark = base.spark
    ids = refresh_stock(base, root)
    rows_before = _live(spark, f"{root}/stock", "rows")
    store_loads(loads, base, root, ids)
    refresh_stock(base, root)
    facts = [added_rows(base, root, name) for name in ("inventory", "product_sales")]
    if facts[0] is None:
        touched = spark.createDataFrame([], "product_id long, read_warehouse_id long")
    else:
        touched = facts[0].select(*PAIR).unionByName(facts[1].select(*PAIR)).dropna().distinct()
        touched = stored_once(touched.withColumnRenamed("warehouse_id", "read_warehouse_id"))
    before = _rows_of(touched, rows_before, "quantity").withColumnRenamed("quantity", "quantity_before")
    after = _rows_of(touched, _live(spark, f"{root}/stock", "rows"), "warehouse_name", "quantity", "total_units_sold",
                     "total_revenue", "inventory_created_at")
    pair = ["product_id", "read_warehouse_id"]
    skus = stored_tables(base, root).products.select("product_id", "sku")
    return after.join(before, pair, "left").join(skus, "product_id").select(
        "sku", "warehouse_name", "quantity_before", "quantity", "total_units_sold", "total_revenue",
        "inventory_created_at")
