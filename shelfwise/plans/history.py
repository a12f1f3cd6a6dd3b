"""Stock history: point-in-time stock, end-of-day stock, changes between
consecutive readings, late loads and ties on the newest timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_utc_timestamp, utc_date
from shelfwise.operators.latest import latest_per_key
from shelfwise.operators.ordering import max_before
from shelfwise.plans.stock import PAIR, READING_ORDER
from shelfwise.sources.tables import Tables

DEFAULT_AT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def stock_as_of(t: Tables, at=DEFAULT_AT) -> DataFrame:
    """Newest reading per pair at or before the instant ``at``. The time
    filter reaches the Parquet scan, so later row groups are skipped."""
    inv = t.inventory.filter(F.col("created_at") <= as_utc_timestamp(at))
    latest = latest_per_key(inv, PAIR, READING_ORDER, ["inventory_id", "quantity", "created_at"])
    return latest.select("product_id", "warehouse_id", "inventory_id", "quantity", "created_at")


def daily_closing_stock(t: Tables) -> DataFrame:
    """End-of-day stock per pair for every UTC day with a reading."""
    r = t.readings("product_id", "warehouse_id", "quantity", "created_at")
    g = r.groupBy(*PAIR, utc_date("created_at").alias("day")).agg(
        F.max_by(F.struct("quantity", "inventory_id"), F.struct(*READING_ORDER)).alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("readings_that_day"))
    return g.select(*PAIR, "day", F.col("_last.quantity").alias("closing_quantity"),
                    F.col("_last.inventory_id").alias("closing_inventory_id"), "readings_that_day")


def stockout_days(t: Tables) -> DataFrame:
    """Per pair with readings: days read, days whose closing stock was zero
    or below (a NULL closing quantity is not a stock-out), and the first and
    last such day."""
    closing = daily_closing_stock(t)
    out = F.col("closing_quantity") <= 0
    g = closing.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("reading_days"),
        F.count(F.when(out, 1)).cast("bigint").alias("stockout_days"),
        F.min(F.when(out, F.col("day"))).alias("first_stockout_day"),
        F.max(F.when(out, F.col("day"))).alias("last_stockout_day"))
    return g


def reading_changes(t: Tables) -> DataFrame:
    """Change between consecutive readings of each pair (by time, then id).

    A pair can hold a large share of all readings, so the ordering window is
    cut into (pair, day) segments. Each segment's first reading takes its
    predecessor from the last reading of the pair's previous segment, found
    over one row per segment.
    """
    r = t.readings("product_id", "warehouse_id", "quantity", "created_at").withColumn(
        "_seg", utc_date("created_at"))
    seg_keys = [*PAIR, "_seg"]
    w = Window.partitionBy(*seg_keys).orderBy(*READING_ORDER)
    local = r.select("*", F.lag("inventory_id").over(w).alias("_prev_id"),
                     F.lag("quantity").over(w).alias("_prev_q"))
    last = r.groupBy(*seg_keys).agg(
        F.max_by(F.struct("inventory_id", "quantity"), F.struct(*READING_ORDER)).alias("_last"))
    carry = last.select(*[F.col(c).alias(f"c{c}") for c in seg_keys],
                        F.lag("_last").over(Window.partitionBy(*PAIR).orderBy("_seg")).alias("_carry"))
    cond = [local[c].eqNullSafe(carry[f"c{c}"]) for c in seg_keys]
    j = local.join(carry, cond, "left")
    first = F.col("_prev_id").isNull()
    prev_id = F.when(first, F.col("_carry.inventory_id")).otherwise(F.col("_prev_id"))
    prev_q = F.when(first, F.col("_carry.quantity")).otherwise(F.col("_prev_q"))
    return j.select("inventory_id", "product_id", "warehouse_id", "created_at", "quantity",
                    prev_id.alias("previous_inventory_id"), prev_q.alias("previous_quantity"),
                    (F.col("quantity").cast("bigint") - prev_q.cast("bigint")).alias("change"))


def late_arrivals(t: Tables) -> DataFrame:
    """Readings loaded after a newer reading had already arrived (ids grow in
    arrival order), with how late they were."""
    r = t.readings("created_at")
    seen = max_before(r, "inventory_id", "created_at", "newer_seen_at")
    late = seen.filter(F.col("newer_seen_at") > F.col("created_at"))
    secs = F.floor((F.unix_micros("newer_seen_at") - F.unix_micros("created_at")) / F.lit(1_000_000))
    return late.select("inventory_id", "created_at", "newer_seen_at", secs.cast("bigint").alias("lateness_seconds"))


def latest_reading_ties(t: Tables) -> DataFrame:
    """Pairs whose newest timestamp is shared by several readings, with the
    reading chosen (largest id) and the spread of tied quantities."""
    r = t.readings("product_id", "warehouse_id", "quantity", "created_at")
    per_time = r.groupBy(*PAIR, "created_at").agg(
        F.count(F.lit(1)).alias("n"), F.max("inventory_id").alias("chosen_id"),
        F.max_by("quantity", "inventory_id").alias("chosen_q"),
        F.min("quantity").alias("min_q"), F.max("quantity").alias("max_q"))
    newest = latest_per_key(per_time, PAIR, ["created_at"],
                            ["created_at", "n", "chosen_id", "chosen_q", "min_q", "max_q"])
    ties = newest.filter(F.col("n") >= 2)
    return ties.select(*PAIR, F.col("created_at").alias("latest_created_at"),
                       F.col("n").cast("bigint").alias("tied_readings"),
                       F.col("chosen_id").alias("chosen_inventory_id"), F.col("chosen_q").alias("chosen_quantity"),
                       F.col("min_q").alias("min_quantity"), F.col("max_q").alias("max_quantity"))


_R = "r AS (SELECT DISTINCT * FROM inventory)"

STOCK_AS_OF_SQL = f"""
WITH {_R},
l AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                   ORDER BY created_at DESC, inventory_id DESC) AS rn
      FROM r WHERE created_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
SELECT product_id, warehouse_id, inventory_id, quantity, created_at FROM l WHERE rn = 1
"""

DAILY_CLOSING_STOCK_SQL = f"""
WITH {_R},
d AS (SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day FROM r),
l AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, day
                                   ORDER BY created_at DESC, inventory_id DESC) AS rn,
             count(*) OVER (PARTITION BY product_id, warehouse_id, day) AS n FROM d)
SELECT product_id, warehouse_id, day, quantity AS closing_quantity, inventory_id AS closing_inventory_id,
       n AS readings_that_day
FROM l WHERE rn = 1
"""

READING_CHANGES_SQL = f"""
WITH {_R},
l AS (SELECT *, lag(inventory_id) OVER w AS previous_inventory_id, lag(quantity) OVER w AS previous_quantity
      FROM r WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY created_at, inventory_id))
SELECT inventory_id, product_id, warehouse_id, created_at, quantity, previous_inventory_id, previous_quantity,
       CAST(quantity AS BIGINT) - previous_quantity AS change
FROM l
"""

LATE_ARRIVALS_SQL = f"""
WITH {_R},
m AS (SELECT inventory_id, created_at,
             max(created_at) OVER (ORDER BY inventory_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS newer_seen_at
      FROM r)
SELECT inventory_id, created_at, newer_seen_at,
       CAST(floor((epoch_us(newer_seen_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM m WHERE newer_seen_at > created_at
"""

LATEST_READING_TIES_SQL = f"""
WITH {_R},
mx AS (SELECT product_id, warehouse_id, max(created_at) AS latest_created_at FROM r GROUP BY 1, 2),
tied AS (SELECT r.* FROM r JOIN mx ON r.product_id IS NOT DISTINCT FROM mx.product_id
          AND r.warehouse_id IS NOT DISTINCT FROM mx.warehouse_id AND r.created_at = mx.latest_created_at)
SELECT product_id, warehouse_id, max(created_at) AS latest_created_at, count(*) AS tied_readings,
       max(inventory_id) AS chosen_inventory_id, arg_max(quantity, inventory_id) AS chosen_quantity,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM tied GROUP BY product_id, warehouse_id HAVING count(*) >= 2
"""

STOCKOUT_DAYS_SQL = f"""
WITH c AS ({DAILY_CLOSING_STOCK_SQL})
SELECT product_id, warehouse_id, count(*) AS reading_days,
       count(*) FILTER (WHERE closing_quantity <= 0) AS stockout_days,
       min(day) FILTER (WHERE closing_quantity <= 0) AS first_stockout_day,
       max(day) FILTER (WHERE closing_quantity <= 0) AS last_stockout_day
FROM c GROUP BY product_id, warehouse_id
"""


def month(col) -> F.Column:
    """First day of the calendar month of a date."""
    return F.trunc(col, "month")


def stock_turnover(t: Tables) -> DataFrame:
    """Inventory turnover per known product and calendar month (UTC).

    closing_stock: the sum over the product's warehouse pairs of each pair's
    latest reading at or before the month's end (carried forward from earlier
    months; a NULL quantity counts as unknown). opening_stock: the previous
    month's closing stock. average_stock: the mean of opening and closing, or
    closing alone when the opening is unknown (the product's first month).
    units_sold: units of its sales dated in the month. turnover: units_sold /
    average_stock, NULL when the average is not positive. One row per product
    and month from its first reading through the last month with readings or
    sales.

    Each pair gets one row per month from its first reading (a sequence per
    pair, no cross join); the carry-forward is a window over one pair's months.
    """
    products = t.products.select("product_id")
    r = t.readings("product_id", "warehouse_id", "quantity", "created_at", where=F.col("product_id").isNotNull())
    r = r.join(products, "product_id", "left_semi").withColumn("month", month(utc_date("created_at")))
    last = latest_per_key(r, [*PAIR, "month"], READING_ORDER, ["quantity"])
    s = t.sales("product_id", "units_sold", "sale_date", where=F.col("sale_date").isNotNull())
    s = s.join(products, "product_id", "left_semi")
    sold = s.groupBy("product_id", month("sale_date").alias("month")).agg(F.sum("units_sold").alias("units"))
    end = F.greatest(last.agg(F.max("month")).scalar(), sold.agg(F.max("month")).scalar())
    pairs = last.groupBy(*PAIR).agg(F.min("month").alias("first"))
    grid = pairs.select(*PAIR, F.explode(F.sequence("first", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    read = last.select(*[F.col(c).alias(f"_{c}") for c in (*PAIR, "month")], F.struct("quantity").alias("_r"))
    same = [grid[c].eqNullSafe(read[f"_{c}"]) for c in (*PAIR, "month")]
    filled = grid.join(read, same, "left").select(*PAIR, "month", "_r")
    carry = Window.partitionBy(*PAIR).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("closing", F.last("_r", ignorenulls=True).over(carry)["quantity"])
    closing = filled.groupBy("product_id", "month").agg(F.sum("closing").cast("bigint").alias("closing_stock"))
    prev = closing.select("product_id", F.add_months("month", 1).alias("month"),
                          F.col("closing_stock").alias("opening_stock"))
    out = closing.join(prev, ["product_id", "month"], "left").join(sold, ["product_id", "month"], "left")
    avg = F.when(F.col("opening_stock").isNull(), F.col("closing_stock").cast("double")).otherwise(
        (F.col("opening_stock") + F.col("closing_stock")) / 2.0)
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return out.select("product_id", "month", "opening_stock", "closing_stock", avg.alias("average_stock"),
                      units.alias("units_sold"),
                      F.when(avg > 0, units / avg).alias("turnover"))


STOCK_TURNOVER_SQL = """
WITH r AS (SELECT DISTINCT i.* FROM inventory i JOIN products p ON p.product_id = i.product_id),
m AS (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month FROM r),
last AS (SELECT product_id, warehouse_id, month, quantity FROM (
           SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, month
                                        ORDER BY created_at DESC, inventory_id DESC) AS rn FROM m) WHERE rn = 1),
s AS (SELECT DISTINCT ps.* FROM product_sales ps JOIN products p ON p.product_id = ps.product_id
      WHERE ps.sale_date IS NOT NULL),
sold AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(units_sold) AS units
         FROM s GROUP BY 1, 2),
bounds AS (SELECT greatest((SELECT max(month) FROM last), (SELECT max(month) FROM sold)) AS hi),
pairs AS (SELECT product_id, warehouse_id, min(month) AS first FROM last GROUP BY 1, 2),
grid AS (SELECT product_id, warehouse_id, CAST(unnest(generate_series(first, hi, INTERVAL 1 MONTH)) AS DATE) AS month
         FROM pairs, bounds),
filled AS (SELECT g.product_id, g.warehouse_id, g.month, l.month IS NOT NULL AS has_reading, l.quantity
           FROM grid g LEFT JOIN last l ON l.product_id = g.product_id
            AND l.warehouse_id IS NOT DISTINCT FROM g.warehouse_id AND l.month = g.month),
grp AS (SELECT *, count(*) FILTER (WHERE has_reading) OVER (PARTITION BY product_id, warehouse_id ORDER BY month)
                  AS seg FROM filled),
carried AS (SELECT product_id, warehouse_id, month,
                   first_value(quantity) OVER (PARTITION BY product_id, warehouse_id, seg ORDER BY month) AS closing
            FROM grp),
closing AS (SELECT product_id, month, CAST(sum(closing) AS BIGINT) AS closing_stock FROM carried GROUP BY 1, 2),
j AS (SELECT c.product_id, c.month, p.closing_stock AS opening_stock, c.closing_stock,
             CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold
      FROM closing c LEFT JOIN closing p ON p.product_id = c.product_id AND p.month = c.month - INTERVAL 1 MONTH
      LEFT JOIN sold s ON s.product_id = c.product_id AND s.month = c.month),
a AS (SELECT *, CASE WHEN opening_stock IS NULL THEN CAST(closing_stock AS DOUBLE)
                     ELSE (opening_stock + closing_stock) / 2.0 END AS average_stock FROM j)
SELECT product_id, month, opening_stock, closing_stock, average_stock, units_sold,
       CASE WHEN average_stock > 0 THEN units_sold / average_stock END AS turnover
FROM a
"""
