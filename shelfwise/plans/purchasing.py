"""What to order: how much of each product will sell, and from which supplier
to buy what runs short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, as_utc_timestamp, utc_date
from shelfwise.plans.insights import DAYS_OF_COVER_SQL, DEFAULT_AS_OF, days_of_cover
from shelfwise.sources.tables import Tables

#: A sale is entered at most this many days after its date.
ENTRY_DAYS = 30

FORECAST_AT = "2024-05-01"
FORECAST_DAYS = 28
#: Days of sales a forecast learns from.
HISTORY_DAYS = 120
#: A single sale counts at most this many times the product's usual one.
BULK = 10


def purchase_plan(t: Tables, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """For each pair that sells, the supplier to buy the next ``days`` days'
    units from: the cheapest that delivers before the stock runs out, or else
    the fastest.

    Only a supplier's newest offer for a product counts, and only if it has
    both price and delivery time and the supplier is linked to the product. Per
    product and delivery time one offer is worth keeping, the cheapest, so a
    pair meets few offers however many suppliers a product has.
    """
    cover = F.greatest(F.floor(F.col("quantity").cast("long") * days / F.col("units_30d")), F.lit(0)).cast("long")
    pairs = days_of_cover(t, as_of, days).filter("units_30d > 0 AND quantity IS NOT NULL").select(
        "product_id", "warehouse_id", cover.alias("cover"), F.col("units_30d").alias("units"))
    offers = t.supplier_offers.filter(F.col("offered_at") < as_utc_timestamp(as_of)).groupBy("product_id", "supplier_id").agg(
        F.max_by(F.struct("unit_cost", "lead_time"), F.struct("offered_at", "offer_id")).alias("o"))
    usable = offers.select("product_id", "supplier_id", "o.*").dropna(subset=["unit_cost", "lead_time"]).join(
        t.product_suppliers.select("product_id", "supplier_id"), ["product_id", "supplier_id"], "left_semi")
    cheapest = usable.groupBy("product_id", "lead_time").agg(F.min(F.struct("unit_cost", "supplier_id")).alias("o"))
    cheapest = cheapest.select("product_id", "lead_time", "o.*")

    in_time = F.col("lead_time") <= F.col("cover")
    choice = F.struct((~in_time).alias("late"), F.when(in_time, F.col("unit_cost")).otherwise(F.col("lead_time")).alias("first"),
                      F.when(in_time, F.col("lead_time")).otherwise(F.col("unit_cost")).alias("second"), "supplier_id",
                      "unit_cost", "lead_time")
    chosen = pairs.join(cheapest, "product_id", "left").groupBy("product_id", "warehouse_id", "cover", "units").agg(
        F.min(F.when(F.col("supplier_id").isNotNull(), choice)).alias("o"))
    lead = F.col("o.lead_time")
    return chosen.select(
        "product_id", "warehouse_id", "o.supplier_id", "o.unit_cost", "o.lead_time",
        F.coalesce(~F.col("o.late"), F.lit(False)).alias("in_time"),
        F.when(lead.isNotNull(), F.greatest(F.col("cover") - lead, F.lit(0))).alias("days_left"), "units",
        (F.col("units").cast("decimal(20,0)") * F.col("o.unit_cost")).cast("decimal(31,2)").alias("order_cost"))


def demand_forecast(t: Tables, at=FORECAST_AT, days: int = FORECAST_DAYS, history: int = HISTORY_DAYS) -> DataFrame:
    """Units each product will sell in the ``days`` days from ``at`` on, from
    the sales entered before then.

    The rate is units sold over days observed. The last days count only in
    part, because some of their sales are not entered yet: a day is observed
    once its sales have had time to arrive, so in all the average delay is
    missing. It is learned from dates that are complete. One bulk sale says
    little about the next month, so a sale counts at most ``BULK`` times the
    product's median one.
    """
    end = as_date(at)
    known = t.sales("product_id", "units_sold", "sale_date", "created_at", where=F.col("created_at") < as_utc_timestamp(at))
    first_load = t.product_sales.agg(utc_date(F.min("created_at"))).scalar()
    start = F.greatest(first_load, F.date_sub(end, history))
    sales = known.filter((F.col("sale_date") >= start) & (F.col("sale_date") < end)).select(
        "product_id", F.greatest(F.coalesce("units_sold", F.lit(0)), F.lit(0)).cast("long").alias("units"),
        F.when(F.col("sale_date") < F.date_sub(end, ENTRY_DAYS), F.greatest(
            F.date_diff(utc_date("created_at"), F.col("sale_date")), F.lit(0))).alias("delay"))
    # per product and number of units: enough for medians, sums and the average delay
    sizes = sales.groupBy("product_id", "units").agg(
        F.count("*").alias("n"), F.sum("delay").alias("delay"), F.count("delay").alias("complete"))
    products = sizes.groupBy("product_id").agg(
        F.percentile("units", F.lit(0.5), F.col("n")).alias("median"), F.sum("delay").alias("delay"),
        F.sum("complete").alias("complete"))
    capped = F.least(F.col("units").cast("double"), F.greatest("median", F.lit(1.0)) * BULK)
    sold = sizes.join(products.select("product_id", "median"), "product_id").groupBy("product_id").agg(
        F.sum(capped * F.col("n")).alias("units"))
    delay = products.agg(F.coalesce(F.sum("delay") / F.sum("complete"), F.lit(0.0))).scalar()
    observed = F.greatest(F.date_diff(end, start) - delay, F.lit(1.0))
    return t.products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce(F.col("units") * days / observed, F.lit(0.0)).alias("forecast_units"))


PURCHASE_PLAN_SQL = f"""
WITH c AS ({DAYS_OF_COVER_SQL}),
p AS (SELECT product_id, warehouse_id, units_30d AS units,
             greatest(CAST(floor(quantity * 30.0 / units_30d) AS BIGINT), 0) AS cover
      FROM c WHERE units_30d > 0 AND quantity IS NOT NULL),
newest AS (SELECT *, row_number() OVER (PARTITION BY product_id, supplier_id ORDER BY offered_at DESC, offer_id DESC) AS rn
           FROM supplier_offers WHERE offered_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
u AS (SELECT n.* FROM newest n WHERE rn = 1 AND unit_cost IS NOT NULL AND lead_time IS NOT NULL
      AND (n.product_id, n.supplier_id) IN (SELECT (product_id, supplier_id) FROM product_suppliers)),
j AS (SELECT p.*, u.supplier_id, u.unit_cost, u.lead_time, coalesce(u.lead_time <= p.cover, false) AS in_time
      FROM p LEFT JOIN u USING (product_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY in_time DESC,
             CASE WHEN in_time THEN unit_cost ELSE lead_time END, lead_time, unit_cost, supplier_id) AS place FROM j)
SELECT product_id, warehouse_id, supplier_id, unit_cost, lead_time, in_time,
       CASE WHEN lead_time IS NOT NULL THEN greatest(cover - lead_time, 0) END AS days_left, units,
       CAST(units * unit_cost AS DECIMAL(31,2)) AS order_cost FROM r WHERE place = 1
"""
