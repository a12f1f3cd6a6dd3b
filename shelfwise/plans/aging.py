"""Inventory aging: how much of each product's reading history falls in each
age band.

Every reading counts (not only the latest), so the readings are collapsed to
one per id before summing. The sum is then a partial/final aggregate on
(product, band): at most four rows per product cross the second shuffle.

For more than one date, ``quantity_history`` sums the readings up to each day
once. The quantity in a band is then the difference of two of its rows, whatever
the date, and no reading is read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import AGING_BUCKETS, aging_bucket, aging_days, utc_date
from shelfwise.session import stored_once
from shelfwise.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 7, 1)
PRODUCT_DETAILS = ("product_name", "sku", "category", "cost_price", "selling_price", "unit",
                   "lead_time", "created_at")


def quantity_by_age(readings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Summed quantity per product and age band (NULL when all are NULL)."""
    banded = readings.select("product_id", aging_bucket(aging_days("created_at", as_of)).alias("aging_bucket"),
                             "quantity")
    return banded.groupBy("product_id", "aging_bucket").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"))


#: Ages in days at which a band starts, the youngest first.
BAND_STARTS = (0, 31, 61, 91)
#: Readings without a time count as old ones; no later day follows the newest.
UNDATED, OPEN_END = dt.date(1900, 1, 1), dt.date(9999, 12, 31)


def quantity_history(readings: DataFrame) -> DataFrame:
    """Per product and day with readings: all readings up to that day, as their
    number (``readings``), the number that hold a quantity (``measured``) and
    the summed ``quantity``. A row holds from ``day`` until before ``next_day``."""
    daily = (readings.groupBy("product_id", F.coalesce(utc_date("created_at"), F.lit(UNDATED)).alias("day"))
             .agg(F.count(F.lit(1)).alias("readings"), F.count("quantity").alias("measured"),
                  F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))
    days = Window.partitionBy("product_id").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("product_id", "day", F.coalesce(F.lead("day").over(days), F.lit(OPEN_END)).alias("next_day"),
                        *[F.sum(c).over(so_far).alias(c) for c in ("readings", "measured", "quantity")])


def quantity_by_age_on(history: DataFrame, dates: Sequence[dt.date], later_readings: bool = False) -> DataFrame:
    """(as_of, product_id, aging_bucket, total_quantity) on each of ``dates``,
    from a ``quantity_history``. Readings taken after a date are left out, or
    with ``later_readings`` count as new, as in ``quantity_by_age``."""
    ends = [(date, band, date - dt.timedelta(days=start)) for date in dates for band, start in enumerate(BAND_STARTS)]
    if later_readings:
        ends = [(date, band, end if band else OPEN_END - dt.timedelta(days=1)) for date, band, end in ends]
    if not ends:
        ends, history = [(DEFAULT_AS_OF, 0, DEFAULT_AS_OF)], history.limit(0)
    wanted = F.array(*[F.struct(F.lit(date).alias("as_of"), F.lit(band).alias("band"), F.lit(end).alias("end"))
                       for date, band, end in ends])
    held = (history.filter((F.col("day") <= max(e for _, _, e in ends)) & (F.col("next_day") > min(e for _, _, e in ends)))
            .select("*", F.explode(F.filter(wanted, lambda w: (w.end >= F.col("day")) & (w.end < F.col("next_day")))).alias("at")))
    # what was read up to the end of a band, less what was read up to the end of the next older one
    signs = F.explode(F.array(F.struct(F.col("at.band").alias("band"), F.lit(1).alias("sign")),
                              F.struct((F.col("at.band") - 1).alias("band"), F.lit(-1).alias("sign"))))
    parts = held.select("*", signs.alias("part")).filter("part.band >= 0")
    sums = parts.groupBy("at.as_of", "product_id", "part.band").agg(
        *[F.sum(F.col(c) * F.col("part.sign")).alias(c) for c in ("readings", "measured", "quantity")])
    return sums.filter("readings > 0").select(
        "as_of", "product_id", F.element_at(F.array(*map(F.lit, AGING_BUCKETS)), F.col("band") + 1).alias("aging_bucket"),
        F.when(F.col("measured") > 0, F.col("quantity")).cast("bigint").alias("total_quantity"))


def aging_trend(t: Tables) -> DataFrame:
    """How the age of what was read developed: per month end, known product and
    age band, the summed quantity of the readings taken by then. The months run
    from the first to the last one with a reading."""
    known = t.readings("product_id", "quantity", "created_at").join(t.products.select("product_id"), "product_id", "left_semi")
    history = stored_once(quantity_history(known))
    first, last = history.filter(F.col("day") > UNDATED).agg(F.min("day"), F.max("day")).first()
    ends = []
    while first and first <= last:
        first = (first.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
        ends.append(first - dt.timedelta(days=1))
    return quantity_by_age_on(history, ends)


def inventory_aging(t: Tables, as_of=DEFAULT_AS_OF, history: DataFrame | None = None) -> DataFrame:
    """The aging mart: per product and occupied band the summed quantity of
    all its readings, with product details; a never-stocked product gets one
    '90+ Days' row with a NULL total. With a stored ``quantity_history`` the
    readings themselves are not read."""
    if history is not None:
        totals = quantity_by_age_on(history, [as_of], later_readings=True).drop("as_of")
    else:
        # readings without a product can match no product row; dropping them
        # before copies are collapsed lets the condition reach the scan
        readings = t.readings("product_id", "quantity", "created_at", where=F.col("product_id").isNotNull())
        totals = quantity_by_age(readings, as_of)
    products = t.products.select("product_id", *PRODUCT_DETAILS)
    joined = products.join(totals, "product_id", "left")
    return joined.select(
        "product_id", F.coalesce("aging_bucket", F.lit(AGING_BUCKETS[-1])).alias("aging_bucket"),
        "total_quantity", *PRODUCT_DETAILS)


INVENTORY_AGING_SQL = """
WITH r AS (SELECT DISTINCT * FROM inventory),
a AS (SELECT product_id, quantity,
             DATE '2024-07-01' - CAST(timezone('UTC', created_at) AS DATE) AS age FROM r),
b AS (SELECT product_id, quantity,
             CASE WHEN age <= 30 THEN '0–30 Days' WHEN age <= 60 THEN '31–60 Days'
                  WHEN age <= 90 THEN '61–90 Days' ELSE '90+ Days' END AS aging_bucket FROM a),
g AS (SELECT product_id, aging_bucket, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM b GROUP BY product_id, aging_bucket)
SELECT p.product_id, coalesce(g.aging_bucket, '90+ Days') AS aging_bucket, g.total_quantity,
       p.product_name, p.sku, p.category, p.cost_price, p.selling_price, p.unit, p.lead_time, p.created_at
FROM products p LEFT JOIN g ON g.product_id = p.product_id
"""

AGING_TREND_SQL = """
WITH r AS (SELECT DISTINCT i.* FROM inventory i JOIN products p ON p.product_id = i.product_id),
d AS (SELECT product_id, quantity, CAST(timezone('UTC', created_at) AS DATE) AS day FROM r),
m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)),
                                                  INTERVAL 1 MONTH)) AS DATE)) AS as_of FROM d),
b AS (SELECT as_of, product_id, quantity,
             CASE WHEN as_of - day <= 30 THEN '0–30 Days' WHEN as_of - day <= 60 THEN '31–60 Days'
                  WHEN as_of - day <= 90 THEN '61–90 Days' ELSE '90+ Days' END AS aging_bucket
      FROM m JOIN d ON d.day IS NULL OR d.day <= m.as_of)
SELECT as_of, product_id, aging_bucket, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM b GROUP BY as_of, product_id, aging_bucket
"""
