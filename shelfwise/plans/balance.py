"""Where stock went and where it should go: readings reconciled with sales,
transfers between warehouses, and sales set against the catalogue's prices.

One product, warehouse or SKU may hold a large share of all rows, so every
ordering window here is cut by day or runs over rows already summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import aging_bucket, as_date, utc_date
from shelfwise.functions.money import line_amount, parse_price
from shelfwise.functions.text import format_sku
from shelfwise.plans.aging import DEFAULT_AS_OF
from shelfwise.plans.catalog import RECORDS_CTE
from shelfwise.plans.stock import LATEST_READINGS_SQL, LOW_STOCK_THRESHOLD, PAIR, latest_readings
from shelfwise.sources import catalog as src_catalog
from shelfwise.sources.tables import Tables


def _supplied_days(t: Tables, sold: Column) -> DataFrame:
    """Per pair and day with a reading or sale: its ``readings``, the quantity of
    the first and last of them and what they had ``supplied`` (the stock plus
    everything sold so far), and the units ``received`` and ``missing`` between
    readings of the day and ``overnight``, since the last reading of an earlier day.

    Between two readings a rise of ``supplied`` was received, a fall is
    missing. Readings without a quantity are left out; of readings at the same
    instant the largest id counts. The sums run within each day first, then
    over one row per pair and day. Readings and sales are dealt out by pair and
    day once, which serves every step within a day.
    """
    paired = F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    # copies of a reading cannot change which one is chosen at an instant
    readings = t.inventory.filter(paired & F.col("quantity").isNotNull()).select(
        *PAIR, "created_at", F.struct("inventory_id", "quantity").alias("reading"), F.lit(0).alias("units"))
    sales = t.sales("product_id", "warehouse_id", "units_sold", "created_at", where=paired).select(
        *PAIR, "created_at", F.lit(None).alias("reading"), sold.alias("units"))
    day = [*PAIR, "day"]
    moments = (readings.unionByName(sales).withColumn("day", utc_date("created_at")).repartition(*day)
               .groupBy(*day, "created_at")
               .agg(F.max("reading")["quantity"].alias("quantity"), F.sum("units").alias("units")))
    in_day = Window.partitionBy(*day).orderBy("created_at")
    supplied = F.when(F.col("quantity").isNotNull(), F.col("quantity") + F.sum("units").over(in_day))
    moments = moments.withColumn("supplied", supplied)
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    moments = moments.withColumn("change", F.col("supplied") - F.last("supplied", ignorenulls=True).over(earlier))
    at = F.when(F.col("quantity").isNotNull(), F.struct("created_at", "quantity", "supplied"))
    days = moments.groupBy(*day).agg(
        F.count("quantity").alias("readings"), F.sum("units").alias("units"), F.min(at).alias("first"),
        F.max(at).alias("last"), F.sum(F.greatest("change", F.lit(0))).alias("received"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("missing"))
    days = days.select(*day, "readings", "units", "received", "missing", *[
        F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("quantity", "supplied")])
    before = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sold_before = F.coalesce(F.sum("units").over(before), F.lit(0))
    days = days.withColumns({c: F.col(c) + sold_before for c in ("first_supplied", "last_supplied")})
    overnight = F.col("first_supplied") - F.last("last_supplied", ignorenulls=True).over(before)
    return days.withColumn("overnight", overnight)


def stock_reconciliation(t: Tables) -> DataFrame:
    """Per pair with two readings or more: units received, and units missing
    that sales do not explain."""
    days = _supplied_days(t, F.coalesce("units_sold", F.lit(0))).filter("readings > 0")

    def total(within: str, sign: int):
        return F.sum(F.coalesce(within, F.lit(0)) + F.greatest(F.lit(sign) * F.coalesce("overnight", F.lit(0)), F.lit(0)))

    first, last = [pick(F.struct("day", f"{end}_quantity", f"{end}_supplied")) for end, pick in (("first", F.min), ("last", F.max))]
    pairs = days.groupBy(*PAIR).agg(
        F.sum("readings").alias("readings"), first.alias("first"), last.alias("last"),
        total("received", 1).alias("received"), total("missing", -1).alias("missing")).filter("readings > 1")
    sold = [F.col(f"{end}.{end}_supplied") - F.col(f"{end}.{end}_quantity") for end in ("last", "first")]
    return pairs.select(
        *PAIR, (F.col("readings") - 1).alias("intervals"), "first.first_quantity", "last.last_quantity",
        (sold[0] - sold[1]).alias("units_sold"), F.col("received").alias("units_received"),
        F.col("missing").alias("units_missing"))


def stock_age(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long the units on hand have been stored, first in, first out: per
    pair and age band, the units of the last reading that arrived then.

    Units arrive with a pair's first reading and whenever stock rises by more
    than sales explain. The oldest leave first, so what is left came last: going
    back day by day, each day's arrivals are on hand until the last quantity is
    used up. Units of a day share an age, so one row per pair and day suffices.
    """
    days = _supplied_days(t, F.greatest(F.coalesce("units_sold", F.lit(0)), F.lit(0))).filter("readings > 0")
    arrived = F.coalesce("received", F.lit(0)) + F.greatest(F.coalesce("overnight", "first_quantity"), F.lit(0))
    days = days.select(*PAIR, "day", F.col("last_quantity").cast("long").alias("quantity"), arrived.alias("arrived"))
    back = Window.partitionBy(*PAIR).orderBy(F.desc("day"))
    days = days.withColumn("on_hand", F.first("quantity").over(back)).withColumn(
        "later", F.sum("arrived").over(back) - F.col("arrived"))
    left = F.least("arrived", F.col("on_hand") - F.col("later"))
    band = aging_bucket(F.date_diff(as_date(as_of), F.col("day")))
    return days.withColumn("units", left).filter("units > 0").groupBy(*PAIR, band.alias("aging_bucket")).agg(
        F.sum("units").cast("long").alias("units_on_hand"))


def stock_transfer_plan(t: Tables, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Transfers that lift low stock just above ``threshold`` from what other
    warehouses hold beyond it.

    Per product the units that warehouses lack are lined up, lowest stock
    first, against the units they can spare, highest stock first. Each side's
    warehouses start at a position on that line; between two neighbouring
    starts sender and receiver stay the same, which is one transfer. No pairs
    of warehouses are formed. A NULL quantity neither lacks nor spares.
    """
    latest = (latest_readings(t).filter(F.col("quantity").isNotNull())
              .join(t.products.select("product_id"), "product_id", "left_semi")
              .join(t.warehouse.select("warehouse_id"), "warehouse_id", "left_semi"))
    surplus = F.col("quantity").cast("bigint") - (threshold + 1)
    sides = latest.select(*PAIR, F.abs(surplus).alias("units"), (surplus < 0).alias("lacks")).filter("units > 0")
    # lacking: lowest stock first; sparing: highest stock first. Both mean most units first.
    line = Window.partitionBy("product_id", "lacks").orderBy(F.desc("units"), "warehouse_id")
    ends = F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0))
    starts = sides.withColumn("start", ends - F.col("units"))
    side = {lacks: F.when(F.col("lacks") == lacks, F.col("warehouse_id")) for lacks in (True, False)}
    marks = starts.groupBy("product_id", "start").agg(
        F.max(side[True]).alias("to"), F.max(side[False]).alias("from"),
        F.sum(F.when(F.col("lacks"), F.col("units"))).alias("lacking"),
        F.sum(F.when(~F.col("lacks"), F.col("units"))).alias("spare"))
    product = Window.partitionBy("product_id")
    along = product.orderBy("start")
    moved = F.least(F.coalesce(F.sum("lacking").over(product), F.lit(0)),
                    F.coalesce(F.sum("spare").over(product), F.lit(0)))
    steps = marks.select(
        "product_id", "start", F.last("from", ignorenulls=True).over(along).alias("from_warehouse_id"),
        F.last("to", ignorenulls=True).over(along).alias("to_warehouse_id"),
        F.lead("start").over(along).alias("next"), moved.alias("moved"))
    return steps.filter(F.col("start") < F.col("moved")).select(
        "product_id", "from_warehouse_id", "to_warehouse_id",
        (F.least("next", "moved") - F.col("start")).alias("units"))


def catalog_price_shortfall(t: Tables) -> DataFrame:
    """Per product, its sales as charged against the last catalogue price known
    on their day, to show what stored prices that never change cost or earn.

    Sales without units, price or date, of unknown products, or from before the
    first catalogue price of their SKU are not compared. Sales are summed per
    product and day, and prices thinned to the last of each day, before they
    are put in order.
    """
    whole = F.col("sale_date").isNotNull() & F.col("units_sold").isNotNull() & F.col("unit_price").isNotNull()
    sales = t.sales("product_id", "sale_date", "units_sold", "unit_price", where=whole)
    sold = sales.groupBy("product_id", F.col("sale_date").alias("day")).agg(
        F.count("*").alias("sales"), F.sum("units_sold").alias("units"),
        F.sum(line_amount("units_sold", "unit_price")).alias("charged"))
    sold = sold.join(t.products.select("product_id", "sku").dropna(), "product_id")
    records = src_catalog.record_fields(src_catalog.record_elements(t.catalog_responses))
    prices = records.select(format_sku("id").alias("sku"), utc_date("fetched_at").alias("day"),
                            F.struct("fetched_at", "response_id", "position").alias("seen"),
                            parse_price("price").alias("price")).dropna(subset=["sku", "price"])
    prices = prices.groupBy("sku", "day").agg(F.max_by("price", "seen").alias("price"))
    # a day's price comes before its sales
    both = prices.unionByName(sold, allowMissingColumns=True)
    known = Window.partitionBy("sku").orderBy("day", F.col("product_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    compared = both.withColumn("price", F.last("price", ignorenulls=True).over(known)).filter(
        F.col("product_id").isNotNull() & F.col("price").isNotNull())
    at_catalog = F.col("units").cast("decimal(20,0)") * F.col("price")
    totals = compared.groupBy("product_id").agg(
        F.sum("sales").alias("sales_compared"), F.sum("charged").cast("decimal(31,2)").alias("charged"),
        F.sum(at_catalog).cast("decimal(31,2)").alias("at_catalog_price"))
    return totals.withColumn("shortfall", (F.col("at_catalog_price") - F.col("charged")).cast("decimal(31,2)"))


STOCK_RECONCILIATION_SQL = """
WITH r AS (SELECT product_id, warehouse_id, created_at, arg_max(quantity, inventory_id) AS quantity FROM inventory
           WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2, 3),
i AS (SELECT *, lag(created_at) OVER w AS since, lag(quantity) OVER w AS earlier FROM r
      WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY created_at)),
s AS (SELECT DISTINCT * FROM product_sales),
g AS (SELECT i.product_id, i.warehouse_id, i.created_at, i.quantity, i.earlier,
             CAST(coalesce(sum(s.units_sold), 0) AS BIGINT) AS sold
      FROM i LEFT JOIN s ON s.product_id = i.product_id AND s.warehouse_id = i.warehouse_id
       AND s.created_at > i.since AND s.created_at <= i.created_at
      WHERE i.since IS NOT NULL GROUP BY ALL)
SELECT product_id, warehouse_id, count(*) AS intervals, arg_min(earlier, created_at) AS first_quantity,
       arg_max(quantity, created_at) AS last_quantity, CAST(sum(sold) AS BIGINT) AS units_sold,
       CAST(sum(greatest(quantity - earlier + sold, 0)) AS BIGINT) AS units_received,
       CAST(sum(greatest(earlier - quantity - sold, 0)) AS BIGINT) AS units_missing
FROM g GROUP BY 1, 2
"""

STOCK_TRANSFER_PLAN_SQL = f"""
WITH l AS ({LATEST_READINGS_SQL}),
k AS (SELECT l.product_id, l.warehouse_id, CAST(l.quantity AS BIGINT) AS quantity FROM l
      WHERE product_id IN (SELECT product_id FROM products) AND warehouse_id IN (SELECT warehouse_id FROM warehouse)),
lack AS (SELECT product_id, warehouse_id, 51 - quantity AS units,
                sum(51 - quantity) OVER (PARTITION BY product_id ORDER BY quantity, warehouse_id) AS upto
         FROM k WHERE quantity <= 50),
spare AS (SELECT product_id, warehouse_id, quantity - 51 AS units,
                 sum(quantity - 51) OVER (PARTITION BY product_id ORDER BY quantity DESC, warehouse_id) AS upto
          FROM k WHERE quantity > 51)
SELECT lack.product_id, spare.warehouse_id AS from_warehouse_id, lack.warehouse_id AS to_warehouse_id,
       CAST(least(lack.upto, spare.upto) - greatest(lack.upto - lack.units, spare.upto - spare.units) AS BIGINT) AS units
FROM lack JOIN spare ON spare.product_id = lack.product_id
 AND lack.upto > spare.upto - spare.units AND spare.upto > lack.upto - lack.units
"""

CATALOG_PRICE_SHORTFALL_SQL = f"""
WITH {RECORDS_CTE},
p AS (SELECT printf('SKU-%05d', id) AS sku, CAST(timezone('UTC', fetched_at) AS DATE) AS day, fetched_at, response_id,
             position, TRY_CAST(round(TRY_CAST(trim(price) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price
      FROM rec WHERE id IS NOT NULL),
d AS (SELECT sku, day, arg_max(price, (fetched_at, response_id, position)) AS price
      FROM p WHERE price IS NOT NULL GROUP BY sku, day),
s AS (SELECT DISTINCT ps.*, pr.sku FROM product_sales ps JOIN products pr ON pr.product_id = ps.product_id
      WHERE sale_date IS NOT NULL AND units_sold IS NOT NULL AND unit_price IS NOT NULL),
c AS (SELECT s.product_id, s.units_sold * s.unit_price AS charged, s.units_sold * d.price AS at_catalog
      FROM s ASOF JOIN d ON d.sku = s.sku AND s.sale_date >= d.day)
SELECT product_id, count(*) AS sales_compared, CAST(sum(charged) AS DECIMAL(31,2)) AS charged,
       CAST(sum(at_catalog) AS DECIMAL(31,2)) AS at_catalog_price,
       CAST(sum(at_catalog) - sum(charged) AS DECIMAL(31,2)) AS shortfall
FROM c GROUP BY product_id
"""

STOCK_AGE_SQL = """
WITH r AS (SELECT product_id, warehouse_id, created_at, arg_max(quantity, inventory_id) AS quantity FROM inventory
           WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2, 3),
i AS (SELECT *, lag(created_at) OVER w AS since, lag(quantity) OVER w AS earlier FROM r
      WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY created_at)),
s AS (SELECT DISTINCT * FROM product_sales),
a AS (SELECT i.product_id, i.warehouse_id, i.created_at, i.quantity,
             greatest(i.quantity - coalesce(i.earlier, 0) + coalesce(sum(greatest(s.units_sold, 0)), 0), 0) AS arrived
      FROM i LEFT JOIN s ON s.product_id = i.product_id AND s.warehouse_id = i.warehouse_id
       AND s.created_at > i.since AND s.created_at <= i.created_at
      GROUP BY i.product_id, i.warehouse_id, i.created_at, i.quantity, i.earlier),
f AS (SELECT *, first_value(quantity) OVER w AS on_hand, sum(arrived) OVER w - arrived AS later FROM a
      WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY created_at DESC)),
u AS (SELECT *, least(arrived, on_hand - later) AS units,
             date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') AS age FROM f)
SELECT product_id, warehouse_id, CASE WHEN age <= 30 THEN '0–30 Days' WHEN age <= 60 THEN '31–60 Days'
       WHEN age <= 90 THEN '61–90 Days' ELSE '90+ Days' END AS aging_bucket, CAST(sum(units) AS BIGINT) AS units_on_hand
FROM u WHERE units > 0 GROUP BY 1, 2, 3
"""
