"""Streaming current stock, running sales totals, daily sales and low-stock
alerts.

* current stock: a streaming ``max_by`` aggregate per pair in update mode.
  The state store keeps one row per pair for as long as the job runs (no
  watermark: a pair's newest reading must never be forgotten), and a late,
  older reading loses the comparison on (created_at, inventory_id).
* sales totals: running sums per pair. The ids counted so far are kept as
  bitmaps (``streaming.seen``), so a replayed sale counts once however late.
* daily sales: the same by sale date. There is no watermark: it would follow
  the greatest date seen, so one sale with a future date would close every
  earlier day.
* low-stock alerts: an arrival-ordered rule per pair. Each micro-batch is
  compared with the newest time and the last id seen of its pairs, which are
  kept in a table of their own.

What the streams publish is a keyed log (``streaming.common``), whose readers
never go back further than its last full copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.stock import (LATEST_READINGS_SQL, LOW_STOCK_THRESHOLD, PAIR, READING_ORDER,
                                   SALES_TOTALS_BY_PAIR_SQL, at_or_below, located_warehouses)
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import Tables
from shelfwise.streaming.common import (BATCH_COLUMN, batch_log_writer, keyed_log_writer, read_keyed_log, read_log,
                                        start, stream_table, values_before)
from shelfwise.streaming.seen import SEEN_IDS, unseen, with_ids

STOCK_LOG = (PAIR, ("inventory_id", "quantity", "created_at"))
TOTALS_LOG = (PAIR, ("total_units_sold", "total_revenue"))
DAILY_LOG = (("sale_date",), ("sale_count", "units", "revenue"))

# --- current stock ----------------------------------------------------------

def current_stock_updates(readings: DataFrame) -> DataFrame:
    """Streaming latest reading per pair (emit updated pairs in update mode)."""
    value = F.struct("inventory_id", "quantity", "created_at")
    g = readings.groupBy(*PAIR).agg(F.max_by(value, F.struct(*READING_ORDER)).alias("_r"))
    return g.select("_r.inventory_id", *PAIR, "_r.quantity", "_r.created_at")


def start_current_stock(spark: SparkSession, folder: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    s = stream_table(spark, folder, "inventory", max_files_per_trigger=max_files_per_trigger)
    return start(current_stock_updates(s), keyed_log_writer(target, *STOCK_LOG), checkpoint, "update", trigger)


def published_current_stock(spark: SparkSession, target: str) -> DataFrame:
    """The published newest reading per pair."""
    return read_keyed_log(spark, target, *STOCK_LOG).select("inventory_id", "product_id", "warehouse_id", "quantity", "created_at")


# --- running sums of sales ------------------------------------------------------

def sums_by_pair(sales: DataFrame) -> DataFrame:
    """Units and revenue per pair, of sales or of such sums."""
    units, revenue = ("units_sold", "total_revenue") if "units_sold" in sales.columns else TOTALS_LOG[1]
    return sales.groupBy(*PAIR).agg(F.sum(units).cast("bigint").alias("total_units_sold"),
                                    F.sum(revenue).cast("decimal(20,2)").alias("total_revenue"))


def sums_by_day(sales: DataFrame) -> DataFrame:
    """Number of sales, units and revenue per sale date, of sales or of such sums."""
    summed = "sale_count" in sales.columns
    count, units, revenue = DAILY_LOG[1] if summed else (F.lit(1), "units_sold", "total_revenue")
    return sales.filter(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.sum(count).cast("bigint").alias("sale_count"),
        F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def _sums_sink(target: str, sums: Callable[[DataFrame], DataFrame], log: tuple):
    """Adds the sales of each micro-batch that were not counted before to the published sums."""
    write, write_seen = keyed_log_writer(f"{target}/sums", *log), keyed_log_writer(f"{target}/seen", *SEEN_IDS)

    def sink(sales: DataFrame, batch_id: int) -> None:
        spark = sales.sparkSession
        seen = values_before(spark, f"{target}/seen", batch_id, *SEEN_IDS)
        fresh = unseen(sales, "sale_id", seen).checkpoint()
        changed = sums(fresh)
        stored = values_before(spark, f"{target}/sums", batch_id, *log)
        if stored is not None:
            keys = changed.select(*[F.col(k).alias(f"_{k}") for k in log[0]])
            stored = stored.join(keys, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in log[0]], "left_semi")
            changed = sums(changed.unionByName(stored.select(*changed.columns)))
        write(changed, batch_id)
        write_seen(with_ids(seen, fresh, "sale_id"), batch_id)
    return sink


def start_sales_totals(spark: SparkSession, folder: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None):
    checkpoint_dir(spark)
    s = stream_table(spark, folder, "product_sales", max_files_per_trigger=max_files_per_trigger)
    s = s.select("sale_id", *PAIR, "units_sold", "total_revenue")
    return start(s, _sums_sink(target, sums_by_pair, TOTALS_LOG), checkpoint, "append", trigger)


def published_sales_totals(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed_log(spark, f"{target}/sums", *TOTALS_LOG)


def start_daily_sales(spark: SparkSession, folder: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None):
    checkpoint_dir(spark)
    s = stream_table(spark, folder, "product_sales", max_files_per_trigger=max_files_per_trigger)
    s = s.select("sale_id", "sale_date", "units_sold", "total_revenue")
    return start(s, _sums_sink(target, sums_by_day, DAILY_LOG), checkpoint, "append", trigger)


def published_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed_log(spark, f"{target}/sums", *DAILY_LOG)


# --- low-stock alerts ---------------------------------------------------------------

SEEN_LOG = (PAIR, ("newest_at", "last_id"))

#: Readings are ordered within spans of this many ids, so no task orders a whole pair.
ID_SPAN = 100_000


def unseen_readings(readings: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The ``readings`` with larger ids than those ``seen`` of their pair, each
    once, with the newest time seen of it (``newest_at``)."""
    once = readings.dropDuplicates(["inventory_id"])
    if seen is None:
        return once.withColumn("newest_at", F.lit(None).cast("timestamp"))
    seen = seen.select(*[F.col(c).alias(f"_{c}") for c in PAIR], "newest_at", "last_id")
    joined = once.join(seen, [once[c].eqNullSafe(seen[f"_{c}"]) for c in PAIR], "left")
    return joined.filter(F.col("last_id").isNull() | (F.col("inventory_id") > F.col("last_id"))).select(
        *once.columns, "newest_at")


def newest_on_arrival(readings: DataFrame, id_span: int = ID_SPAN) -> DataFrame:
    """The unseen readings that no reading of their pair with a smaller id is newer than."""
    span = [*PAIR, "span"]
    rows = readings.withColumn("span", F.floor(F.col("inventory_id") / id_span))
    in_span = Window.partitionBy(*span).orderBy("inventory_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("in_span", F.max("created_at").over(in_span))
    earlier = Window.partitionBy(*PAIR).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*span).agg(F.max("created_at").alias("newest")).select(
        *[F.col(c).alias(f"_{c}") for c in span], F.max("newest").over(earlier).alias("in_earlier"))
    joined = rows.join(spans, [rows[c].eqNullSafe(spans[f"_{c}"]) for c in span])
    before = F.greatest("newest_at", "in_span", "in_earlier")
    return joined.filter(before.isNull() | (F.col("created_at") >= before)).select(*readings.columns)


def _alert_sink(t: Tables, target: str, threshold: int):
    write, write_seen = batch_log_writer(f"{target}/alerts"), keyed_log_writer(f"{target}/seen", *SEEN_LOG)

    def sink(df: DataFrame, batch_id: int) -> None:
        fresh = unseen_readings(df, values_before(df.sparkSession, f"{target}/seen", batch_id, *SEEN_LOG)).checkpoint()
        now = t.reread()  # products and warehouses stored while the stream runs count, too
        products = now.products.select("product_id", "product_name")
        wh = located_warehouses(now).select(F.col("warehouse_id").alias("wid"), "warehouse_name", "location_name")
        low = at_or_below(newest_on_arrival(fresh), threshold)
        rows = low.join(products, "product_id").join(wh, F.col("warehouse_id") == F.col("wid"), "left")
        write(rows.select("inventory_id", "product_id", "product_name", "quantity",
                          F.lit(threshold).cast("int").alias("threshold"), F.col("wid").alias("warehouse_id"),
                          "warehouse_name", "location_name"), batch_id)
        write_seen(fresh.groupBy(*PAIR).agg(
            F.greatest(F.max("created_at"), F.max("newest_at")).alias("newest_at"),
            F.max("inventory_id").alias("last_id")), batch_id)
    return sink


def start_low_stock_alerts(t: Tables, folder: str, target: str, checkpoint: str, threshold: int = LOW_STOCK_THRESHOLD,
                           max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Publish an alert for every reading landing in ``folder`` that becomes its
    pair's newest and is at or under ``threshold``."""
    checkpoint_dir(t.spark)
    s = stream_table(t.spark, folder, "inventory", max_files_per_trigger=max_files_per_trigger)
    return start(s, _alert_sink(t, target, threshold), checkpoint, "append", trigger)


def published_alerts(spark: SparkSession, target: str) -> DataFrame:
    return read_log(spark, f"{target}/alerts").drop(BATCH_COLUMN)


# Reference SQL: what each stream has published once all input is processed.
STREAM_CURRENT_STOCK_SQL = LATEST_READINGS_SQL
STREAM_SALES_TOTALS_SQL = SALES_TOTALS_BY_PAIR_SQL

STREAM_DAILY_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM product_sales)
SELECT sale_date, count(*) AS sale_count, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM s WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

STREAM_LOW_STOCK_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT i.* FROM inventory i JOIN products p ON p.product_id = i.product_id),
m AS (SELECT *, max(created_at) OVER (PARTITION BY product_id, warehouse_id ORDER BY inventory_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM r)
SELECT m.inventory_id, m.product_id, p.product_name, m.quantity, 50 AS threshold, w.warehouse_id,
       w.warehouse_name, wl.location_name
FROM m JOIN products p ON p.product_id = m.product_id
LEFT JOIN warehouse w ON w.warehouse_id = m.warehouse_id
LEFT JOIN warehouse_locations wl ON wl.location_id = w.location_id
WHERE m.quantity <= 50 AND (m.newest_before IS NULL OR m.created_at >= m.newest_before)
"""
