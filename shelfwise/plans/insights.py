"""Dashboard measures: valuation, availability, ABC classes, movement,
trends, best sellers, revenue shares, warehouse and supplier summaries.

Sales are always taken from ``product_sales`` (each sale once), not from the
marts, because the stock mart drops sales of pairs never stocked and the
daily mart inflates them. Product-level measures aggregate the sales per
product first, so the join to ``products`` sees one row per product instead
of every sale and a best-selling product cannot skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, utc_date, week_start
from shelfwise.operators.ordering import ntile_of, rank_with_prefix
from shelfwise.plans.stock import LOW_STOCK_THRESHOLD, latest_readings
from shelfwise.session import stored_once
from shelfwise.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 7, 1)
TOP_K = 10


def _sum0(col: str, dtype: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def sales_by_product(t: Tables) -> DataFrame:
    """Per product_id as stored: sale count, units and revenue (NULL-skipping sums)."""
    s = t.sales("product_id", "units_sold", "total_revenue")
    return s.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"))


def _latest_known(t: Tables) -> DataFrame:
    """Latest reading per pair, restricted to known products, with prices."""
    products = t.products.select("product_id", "category", "cost_price", "selling_price", "lead_time")
    return latest_readings(t).join(products, "product_id", "inner")


# --- valuation and availability ---------------------------------------------

def _valuation(df: DataFrame, by: list[str]) -> DataFrame:
    q = F.col("quantity").cast("decimal(10,0)")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(q * F.col("cost_price")).cast("decimal(31,2)").alias("cost_value"),
        F.sum(q * F.col("selling_price")).cast("decimal(31,2)").alias("retail_value"))


def stock_valuation_by_warehouse(t: Tables) -> DataFrame:
    """Current stock per warehouse valued at cost and at selling price."""
    known = _latest_known(t).join(t.warehouse.select("warehouse_id", "warehouse_name"), "warehouse_id", "inner")
    v = _valuation(known, ["warehouse_id", "warehouse_name"])
    return v.select("warehouse_id", "warehouse_name", "pair_count", "total_quantity", "cost_value", "retail_value")


def stock_valuation_by_category(t: Tables) -> DataFrame:
    """Current stock per product category valued at cost and at selling price."""
    return _valuation(_latest_known(t), ["category"])


def stock_by_location(t: Tables) -> DataFrame:
    """Current stock summed per warehouse location (NULL: unknown or unlocated)."""
    latest = latest_readings(t)
    wh = t.warehouse.select(F.col("warehouse_id").alias("wid"), "location_id")
    located = latest.join(wh, latest.warehouse_id == wh.wid, "left")
    g = located.groupBy("location_id").agg(
        F.count_distinct("warehouse_id").cast("bigint").alias("warehouse_count"),
        F.count(F.lit(1)).cast("bigint").alias("pair_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"))
    loc = t.warehouse_locations.select("location_id", "location_name")
    g = g.join(loc, "location_id", "left")
    return g.select("location_id", "location_name", "warehouse_count", "pair_count", "total_quantity")


def product_availability(t: Tables, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Per product: units on hand over its pairs' latest readings, warehouses
    with positive stock, and a status of never stocked, out, low or ok."""
    per_product = latest_readings(t).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_on_hand"),
        F.count(F.when(F.col("quantity") > 0, 1)).cast("bigint").alias("warehouses_in_stock"),
        F.count(F.lit(1)).alias("pairs"))
    p = t.products.select("product_id").join(per_product, "product_id", "left")
    status = (F.when(F.col("pairs").isNull(), "never stocked")
              .when(F.col("units_on_hand").isNull() | (F.col("units_on_hand") <= 0), "out")
              .when(F.col("units_on_hand") <= threshold, "low")
              .otherwise("ok"))
    return p.select("product_id", "units_on_hand",
                    F.coalesce("warehouses_in_stock", F.lit(0)).cast("bigint").alias("warehouses_in_stock"),
                    status.alias("status"))


def days_of_cover(t: Tables, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Days the latest stock of each known pair lasts at the rate of the last
    ``days`` days of sales (by sale_date), flagged for reorder when it does
    not outlast the product's lead time or nothing is on hand."""
    end = as_date(as_of)
    start = F.date_sub(end, days)
    stock = _latest_known(t).filter(F.col("warehouse_id").isNotNull())
    sales = t.sales("product_id", "warehouse_id", "units_sold",
                    where=(F.col("sale_date") >= start) & (F.col("sale_date") < end)
                    & F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
    recent = sales.groupBy("product_id", "warehouse_id").agg(F.sum("units_sold").alias("units"))
    j = stock.join(recent, ["product_id", "warehouse_id"], "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    rate = units.cast("double") / F.lit(float(days))
    cover = F.when((rate > 0) & F.col("quantity").isNotNull(), F.col("quantity").cast("double") / rate)
    reorder = F.coalesce(F.col("quantity") <= 0, F.lit(False)) | F.coalesce(cover <= F.col("lead_time"), F.lit(False))
    return j.select("product_id", "warehouse_id", "quantity", units.alias("units_30d"),
                    rate.alias("daily_rate"), cover.alias("days_of_cover"), "lead_time",
                    reorder.alias("reorder"))


def supplier_restock_plan(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each pair flagged by ``days_of_cover``, the product's suppliers,
    those that supply the fewest products first. Suppliers are ranked once per
    product and then joined to its warehouses."""
    flagged = days_of_cover(t, as_of).filter("reorder").select("product_id", "warehouse_id", "quantity")
    links = t.product_suppliers.select("product_id", "supplier_id")
    supplied = links.groupBy("supplier_id").agg(F.count("*").alias("products_supplied"))
    place = Window.partitionBy("product_id").orderBy("products_supplied", "supplier_id")
    ranked = links.join(supplied, "supplier_id").withColumn("supplier_rank", F.row_number().over(place)).join(
        t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
    return flagged.join(ranked, "product_id", "left").select(
        "product_id", "warehouse_id", "quantity", "supplier_id", "supplier_name", "products_supplied", "supplier_rank")


def reorder_suggestions(t: Tables, as_of=DEFAULT_AS_OF, days: int = 30, review_days: int = 7) -> DataFrame:
    """For each pair flagged by ``days_of_cover``: units to order so that
    stock covers the product's lead time plus a review period at the recent
    daily sales rate (never negative), and how many suppliers are linked to
    the product."""
    cover = days_of_cover(t, as_of, days).filter(F.col("reorder"))
    need = F.ceil(F.col("daily_rate") * (F.col("lead_time") + F.lit(review_days)))
    on_hand = F.greatest(F.coalesce(F.col("quantity"), F.lit(0)), F.lit(0))
    suggested = F.greatest(need - on_hand, F.lit(0)).cast("bigint")
    suppliers = t.product_suppliers.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    out = cover.join(suppliers, "product_id", "left")
    return out.select("product_id", "warehouse_id", "quantity", "units_30d", "daily_rate", "lead_time",
                      suggested.alias("suggested_units"),
                      F.coalesce("_n", F.lit(0)).cast("bigint").alias("supplier_count"))


# --- classes and movement ---------------------------------------------------

def abc_classification(t: Tables, cuts: tuple[float, float] = (0.80, 0.95)) -> DataFrame:
    """ABC classes by cumulative revenue share. Products are ordered by revenue
    descending then id; the share of revenue strictly before a product decides
    its class (A below the first cut, B below the second, else C), compared in
    exact decimals."""
    rev = t.products.select("product_id").join(
        sales_by_product(t).select("product_id", "revenue"), "product_id", "left")
    rev = rev.select("product_id", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    ranked = rank_with_prefix(rev, [F.col("revenue").desc(), F.col("product_id").asc()], sums=["revenue"])
    before, total = F.col("before_revenue"), F.col("total_revenue")
    a_cut, b_cut = (F.lit(str(cut)).cast("decimal(4,3)") for cut in cuts)

    def share_below(cut):  # before / total < cut without rounding; a share of no revenue is 0
        return F.when(total > 0, before < total * cut).when(total < 0, before > total * cut).otherwise(F.lit(True))

    cls = F.when(share_below(a_cut), "A").when(share_below(b_cut), "B").otherwise("C")
    share = F.when(total != 0, before.cast("double") / total.cast("double")).otherwise(F.lit(0.0))
    return ranked.select("product_id", "revenue", F.col("position").alias("revenue_rank"),
                         share.alias("share_before"), cls.alias("abc_class"))


def product_movement(t: Tables, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Fast, medium and slow thirds of the products that sold in the last
    ``days`` days (by units, ties by id), and non-moving for the rest."""
    end = as_date(as_of)
    s = t.sales("product_id", "units_sold",
                where=(F.col("sale_date") >= F.date_sub(end, days)) & (F.col("sale_date") < end))
    units = s.groupBy("product_id").agg(F.sum("units_sold").alias("u"))
    p = t.products.select("product_id").join(units, "product_id", "left").select(
        "product_id", F.coalesce("u", F.lit(0)).cast("bigint").alias("units_30d"))
    p = stored_once(p)
    movers = rank_with_prefix(p.filter(F.col("units_30d") > 0),
                              [F.col("units_30d").desc(), F.col("product_id").asc()])
    tier = ntile_of(F.col("position"), F.col("row_total"), 3)
    movers = movers.select("product_id", "units_30d",
                           F.element_at(F.array(F.lit("fast"), F.lit("medium"), F.lit("slow")), tier).alias("movement"))
    idle = p.filter(F.col("units_30d") <= 0).select("product_id", "units_30d", F.lit("non-moving").alias("movement"))
    both = movers.unionByName(idle)
    return both.select("product_id", "units_30d", (F.col("units_30d") / F.lit(float(days))).alias("units_per_day"),
                       "movement")


# --- trends -----------------------------------------------------------------

def _trend(t: Tables, period_col: F.Column, name: str, step_days: int) -> DataFrame:
    s = t.sales("sale_date", "units_sold", "total_revenue", where=F.col("sale_date").isNotNull())
    per = s.groupBy(period_col.alias(name)).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("units_sold").alias("units"),
        F.sum("total_revenue").alias("revenue"))
    per = stored_once(per)
    bounds = per.agg(F.min(name).alias("lo"), F.max(name).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step_days} DAYS"))).alias(name))
    filled = calendar.join(per, name, "left").select(
        name,
        F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    # The previous period is exactly one step earlier (gaps are filled), so an
    # equi-join replaces a window over the whole calendar.
    prev = filled.select(F.date_add(F.col(name), step_days).alias(name),
                         F.col("units").alias("prev_units"), F.col("revenue").alias("prev_revenue"))
    out = filled.join(prev, name, "left")
    return out.select(name, "sale_count", "units", "revenue",
                      (F.col("units") - F.col("prev_units")).cast("bigint").alias("units_change"),
                      (F.col("revenue") - F.col("prev_revenue")).cast("decimal(21,2)").alias("revenue_change"))


def daily_sales_trend(t: Tables) -> DataFrame:
    """Units and revenue per sale day, gaps filled, with the day-on-day change."""
    return _trend(t, F.col("sale_date"), "sale_day", 1)


def weekly_sales_trend(t: Tables) -> DataFrame:
    """Units and revenue per Monday-start week, gaps filled, with the change."""
    return _trend(t, week_start("sale_date"), "week_start", 7)


def sale_entry_lag(t: Tables) -> DataFrame:
    """How many days after their sale date sales were loaded."""
    s = t.sales("sale_date", "units_sold", "created_at", where=F.col("sale_date").isNotNull())
    g = s.groupBy(F.datediff(utc_date("created_at"), F.col("sale_date")).cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("units_sold").cast("bigint").alias("units"))
    g = stored_once(g)
    total = g.agg(F.sum("sale_count")).scalar()
    return g.select("lag_days", F.col("sale_count").cast("bigint"), "units",
                    (F.col("sale_count") / total).alias("share"))


# --- best sellers -----------------------------------------------------------

def top_products_overall(t: Tables, k: int = TOP_K) -> DataFrame:
    """The k best sellers by units (ties by id) among known products."""
    per = sales_by_product(t).join(t.products.select("product_id", "product_name"), "product_id", "inner")
    order = [F.col("units").desc_nulls_last(), F.col("product_id").asc()]
    top = per.orderBy(*order).limit(k)
    # numbering runs over the k rows the limit kept
    ranked = top.withColumn("sales_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("sales_rank", "product_id", "product_name", "units", "revenue")


def _top_per_group(per: DataFrame, group: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col("units").desc_nulls_last(), F.col("product_id").asc())
    ranked = per.withColumn("sales_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("sales_rank") <= k)


def top_products_per_warehouse(t: Tables, k: int = TOP_K) -> DataFrame:
    """The k best sellers by units in each warehouse (known products and
    warehouses). Ranking keeps at most k rows per warehouse and map task
    before the shuffle."""
    s = t.sales("product_id", "warehouse_id", "units_sold", "total_revenue")
    per = s.groupBy("warehouse_id", "product_id").agg(
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"))
    per = (per.join(t.products.select("product_id", "product_name"), "product_id", "inner")
           .join(t.warehouse.select("warehouse_id"), "warehouse_id", "left_semi"))
    top = _top_per_group(per, "warehouse_id", k)
    return top.select("warehouse_id", "sales_rank", "product_id", "product_name", "units", "revenue")


def top_products_per_category(t: Tables, k: int = TOP_K) -> DataFrame:
    """The k best sellers by units in each product category."""
    per = sales_by_product(t).join(
        t.products.select("product_id", "product_name", "category"), "product_id", "inner")
    top = _top_per_group(per, "category", k)
    return top.select("category", "sales_rank", "product_id", "product_name", "units", "revenue")


# --- revenue shares and summaries -------------------------------------------

def _with_total(per: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per-group revenue rows with their share of the grand total, plus one
    total row. The grand total is a scalar subquery over the grouped rows."""
    grand = per.agg(F.sum("revenue").cast("decimal(20,2)")).scalar()
    rows = per.select(*key_cols, F.lit(False).alias("is_total"), "revenue",
                      F.try_divide(F.col("revenue").cast("double"), grand.cast("double")).alias("share"))
    total_row = per.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue")).select(
        *[F.lit(None).alias(c) for c in key_cols], F.lit(True).alias("is_total"), "revenue",
        F.lit(1.0).alias("share"))
    return rows.unionByName(total_row)


def revenue_by_category(t: Tables) -> DataFrame:
    """Revenue and share of the total per category, plus a grand-total row."""
    per = sales_by_product(t).join(t.products.select("product_id", "category"), "product_id", "inner")
    per = per.groupBy("category").agg(_sum0("revenue", "decimal(20,2)").alias("revenue"))
    out = _with_total(per, ["category"])
    return out.select(F.col("category").cast("string"), "is_total", "revenue", "share")


def revenue_by_warehouse(t: Tables) -> DataFrame:
    """Revenue and share of the total per warehouse, plus a grand-total row."""
    s = t.sales("warehouse_id", "total_revenue")
    per = s.groupBy("warehouse_id").agg(_sum0("total_revenue", "decimal(20,2)").alias("revenue"))
    per = per.join(t.warehouse.select("warehouse_id", "warehouse_name"), "warehouse_id", "inner")
    out = _with_total(per, ["warehouse_id", "warehouse_name"])
    return out.select(F.col("warehouse_id").cast("bigint"), "is_total", F.col("warehouse_name").cast("string"),
                      "revenue", "share")


def warehouse_performance(t: Tables, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Per warehouse: units sold, revenue, stock on hand, low-stock pairs and
    a dense revenue rank."""
    s = t.sales("warehouse_id", "units_sold", "total_revenue")
    sales = s.groupBy("warehouse_id").agg(F.sum("units_sold").alias("u"), F.sum("total_revenue").alias("r"))
    stock = latest_readings(t).groupBy("warehouse_id").agg(
        F.sum("quantity").alias("q"), F.count(F.when(F.col("quantity") <= threshold, 1)).alias("low"))
    wh = t.warehouse.select("warehouse_id", "warehouse_name")
    j = wh.join(sales, "warehouse_id", "left").join(stock, "warehouse_id", "left")
    j = j.select("warehouse_id", "warehouse_name",
                 F.coalesce("u", F.lit(0)).cast("bigint").alias("units_sold"),
                 F.coalesce("r", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                 F.coalesce("q", F.lit(0)).cast("bigint").alias("stock_on_hand"),
                 F.coalesce("low", F.lit(0)).cast("bigint").alias("low_stock_pairs"))
    j = stored_once(j)
    # dense rank = place of the warehouse's revenue among the distinct revenues
    levels = rank_with_prefix(j.select("revenue").distinct(), [F.col("revenue").desc()])
    ranks = levels.select("revenue", F.col("position").cast("int").alias("revenue_rank"))
    return j.join(ranks, "revenue", "left").select(
        "warehouse_id", "warehouse_name", "units_sold", "revenue", "stock_on_hand", "low_stock_pairs", "revenue_rank")


def product_sales_summary(t: Tables) -> DataFrame:
    """Per product: sales, units, revenue, cost of goods sold and margin."""
    p = t.products.select("product_id", "cost_price").join(sales_by_product(t), "product_id", "left")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")
    cost = (units.cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(31,2)")
    return p.select("product_id", F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
                    units.alias("units_sold"), revenue.alias("revenue"), cost.alias("cost"),
                    (revenue - cost).cast("decimal(32,2)").alias("margin"))


def supplier_dependency(t: Tables) -> DataFrame:
    """Per supplier: products supplied, and how many have no other supplier."""
    links = t.product_suppliers.select("product_id", "supplier_id")
    per_product = links.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_suppliers"))
    tagged = links.join(per_product, "product_id", "inner")
    per_supplier = tagged.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("supplied"), F.count(F.when(F.col("n_suppliers") == 1, 1)).alias("sole"))
    s = t.suppliers.select("supplier_id", "supplier_name").join(per_supplier, "supplier_id", "left")
    return s.select("supplier_id", "supplier_name",
                    F.coalesce("supplied", F.lit(0)).cast("bigint").alias("products_supplied"),
                    F.coalesce("sole", F.lit(0)).cast("bigint").alias("sole_source_products"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job returns, used by the tests.
# ---------------------------------------------------------------------------

_S = "s AS (SELECT DISTINCT * FROM product_sales)"
_LATEST = """
r AS (SELECT DISTINCT * FROM inventory),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                 ORDER BY created_at DESC, inventory_id DESC) AS rn FROM r) WHERE rn = 1)"""

STOCK_VALUATION_BY_WAREHOUSE_SQL = f"""
WITH {_LATEST}
SELECT w.warehouse_id, w.warehouse_name, count(*) AS pair_count,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * p.cost_price) AS DECIMAL(31,2)) AS cost_value,
       CAST(sum(l.quantity * p.selling_price) AS DECIMAL(31,2)) AS retail_value
FROM latest l JOIN products p ON p.product_id = l.product_id
JOIN warehouse w ON w.warehouse_id = l.warehouse_id
GROUP BY w.warehouse_id, w.warehouse_name
"""

STOCK_VALUATION_BY_CATEGORY_SQL = f"""
WITH {_LATEST}
SELECT p.category, count(*) AS pair_count, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * p.cost_price) AS DECIMAL(31,2)) AS cost_value,
       CAST(sum(l.quantity * p.selling_price) AS DECIMAL(31,2)) AS retail_value
FROM latest l JOIN products p ON p.product_id = l.product_id
GROUP BY p.category
"""

STOCK_BY_LOCATION_SQL = f"""
WITH {_LATEST}
SELECT w.location_id, wl.location_name, count(DISTINCT l.warehouse_id) AS warehouse_count,
       count(*) AS pair_count, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
FROM latest l LEFT JOIN warehouse w ON w.warehouse_id = l.warehouse_id
LEFT JOIN warehouse_locations wl ON wl.location_id = w.location_id
GROUP BY w.location_id, wl.location_name
"""

PRODUCT_AVAILABILITY_SQL = f"""
WITH {_LATEST},
agg AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_on_hand,
               count(*) FILTER (WHERE quantity > 0) AS in_stock, count(*) AS pairs
        FROM latest GROUP BY product_id)
SELECT p.product_id, a.units_on_hand, coalesce(a.in_stock, 0) AS warehouses_in_stock,
       CASE WHEN a.pairs IS NULL THEN 'never stocked'
            WHEN a.units_on_hand IS NULL OR a.units_on_hand <= 0 THEN 'out'
            WHEN a.units_on_hand <= 50 THEN 'low' ELSE 'ok' END AS status
FROM products p LEFT JOIN agg a ON a.product_id = p.product_id
"""

DAYS_OF_COVER_SQL = f"""
WITH {_LATEST}, {_S},
recent AS (SELECT product_id, warehouse_id, sum(units_sold) AS u FROM s
           WHERE sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
           GROUP BY product_id, warehouse_id),
j AS (SELECT l.product_id, l.warehouse_id, l.quantity, CAST(coalesce(r.u, 0) AS BIGINT) AS units_30d,
             p.lead_time
      FROM latest l JOIN products p ON p.product_id = l.product_id
      LEFT JOIN recent r ON r.product_id = l.product_id AND r.warehouse_id = l.warehouse_id
      WHERE l.warehouse_id IS NOT NULL),
k AS (SELECT *, units_30d / 30.0 AS daily_rate FROM j),
c AS (SELECT *, CASE WHEN daily_rate > 0 AND quantity IS NOT NULL THEN quantity / daily_rate END AS days_of_cover
      FROM k)
SELECT product_id, warehouse_id, quantity, units_30d, daily_rate, days_of_cover, lead_time,
       coalesce(quantity <= 0, false) OR coalesce(days_of_cover <= lead_time, false) AS reorder
FROM c
"""

SUPPLIER_RESTOCK_PLAN_SQL = f"""
WITH n AS (SELECT supplier_id, count(*) AS products_supplied FROM product_suppliers GROUP BY supplier_id)
SELECT c.product_id, c.warehouse_id, c.quantity, l.supplier_id, s.supplier_name, n.products_supplied,
       CASE WHEN l.supplier_id IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY c.product_id, c.warehouse_id ORDER BY n.products_supplied, l.supplier_id) AS INTEGER)
       END AS supplier_rank
FROM ({DAYS_OF_COVER_SQL}) c
LEFT JOIN product_suppliers l ON l.product_id = c.product_id
LEFT JOIN n ON n.supplier_id = l.supplier_id
LEFT JOIN suppliers s ON s.supplier_id = l.supplier_id
WHERE c.reorder
"""

ABC_CLASSIFICATION_SQL = f"""
WITH {_S},
rev AS (SELECT p.product_id, CAST(coalesce(sum(s.total_revenue), 0) AS DECIMAL(20,2)) AS revenue
        FROM products p LEFT JOIN s ON s.product_id = p.product_id GROUP BY p.product_id),
o AS (SELECT product_id, revenue,
             row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
             coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(revenue) OVER () AS total
      FROM rev)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN total <> 0 THEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS share_before,
       CASE WHEN before < total * 0.80 THEN 'A' WHEN before < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM o
"""

PRODUCT_MOVEMENT_SQL = f"""
WITH {_S},
u AS (SELECT p.product_id, CAST(coalesce(sum(s.units_sold), 0) AS BIGINT) AS units_30d
      FROM products p LEFT JOIN s ON s.product_id = p.product_id
       AND s.sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
      GROUP BY p.product_id),
m AS (SELECT product_id, ntile(3) OVER (ORDER BY units_30d DESC, product_id) AS tier
      FROM u WHERE units_30d > 0)
SELECT u.product_id, u.units_30d, u.units_30d / 30.0 AS units_per_day,
       CASE m.tier WHEN 1 THEN 'fast' WHEN 2 THEN 'medium' WHEN 3 THEN 'slow' ELSE 'non-moving' END AS movement
FROM u LEFT JOIN m ON m.product_id = u.product_id
"""

_TREND = """
WITH {s},
per AS (SELECT {period} AS p, count(*) AS n, sum(units_sold) AS u, sum(total_revenue) AS r
        FROM s WHERE sale_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL {step} DAY)) AS DATE) AS p FROM per),
f AS (SELECT cal.p, CAST(coalesce(per.n, 0) AS BIGINT) AS sale_count, CAST(coalesce(per.u, 0) AS BIGINT) AS units,
             CAST(coalesce(per.r, 0) AS DECIMAL(20,2)) AS revenue
      FROM cal LEFT JOIN per ON per.p = cal.p)
SELECT p AS {name}, sale_count, units, revenue,
       CAST(units - lag(units) OVER (ORDER BY p) AS BIGINT) AS units_change,
       CAST(revenue - lag(revenue) OVER (ORDER BY p) AS DECIMAL(21,2)) AS revenue_change
FROM f
"""

DAILY_SALES_TREND_SQL = _TREND.format(s=_S, period="sale_date", step=1, name="sale_day")
WEEKLY_SALES_TREND_SQL = _TREND.format(s=_S, period="CAST(date_trunc('week', sale_date) AS DATE)", step=7,
                                       name="week_start")

SALE_ENTRY_LAG_SQL = f"""
WITH {_S},
g AS (SELECT CAST(CAST(timezone('UTC', created_at) AS DATE) - sale_date AS INTEGER) AS lag_days,
             count(*) AS sale_count, CAST(sum(units_sold) AS BIGINT) AS units
      FROM s WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT lag_days, sale_count, units, sale_count / sum(sale_count) OVER () AS share FROM g
"""

_PER_PRODUCT = f"""
{_S},
per AS (SELECT s.product_id, p.product_name, p.category, count(*) AS sale_count,
               CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
        FROM s JOIN products p ON p.product_id = s.product_id
        GROUP BY s.product_id, p.product_name, p.category)"""

TOP_PRODUCTS_OVERALL_SQL = f"""
WITH {_PER_PRODUCT},
r AS (SELECT *, row_number() OVER (ORDER BY units DESC NULLS LAST, product_id) AS sales_rank FROM per)
SELECT CAST(sales_rank AS INTEGER) AS sales_rank, product_id, product_name, units, revenue
FROM r WHERE sales_rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_PER_PRODUCT},
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC NULLS LAST, product_id) AS sales_rank
      FROM per)
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, product_id, product_name, units, revenue
FROM r WHERE sales_rank <= 10
"""

TOP_PRODUCTS_PER_WAREHOUSE_SQL = f"""
WITH {_S},
per AS (SELECT s.warehouse_id, s.product_id, p.product_name, CAST(sum(units_sold) AS BIGINT) AS units,
               CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
        FROM s JOIN products p ON p.product_id = s.product_id
        JOIN warehouse w ON w.warehouse_id = s.warehouse_id
        GROUP BY s.warehouse_id, s.product_id, p.product_name),
r AS (SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY units DESC NULLS LAST, product_id) AS sales_rank
      FROM per)
SELECT warehouse_id, CAST(sales_rank AS INTEGER) AS sales_rank, product_id, product_name, units, revenue
FROM r WHERE sales_rank <= 10
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {_S},
per AS (SELECT p.category, CAST(coalesce(sum(s.total_revenue), 0) AS DECIMAL(20,2)) AS revenue
        FROM s JOIN products p ON p.product_id = s.product_id GROUP BY p.category),
tot AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS g FROM per)
SELECT category, false AS is_total, revenue,
       CASE WHEN g <> 0 THEN CAST(revenue AS DOUBLE) / CAST(g AS DOUBLE) END AS share
FROM per, tot
UNION ALL
SELECT NULL, true, g, 1.0 FROM tot
"""

REVENUE_BY_WAREHOUSE_SQL = f"""
WITH {_S},
per AS (SELECT w.warehouse_id, w.warehouse_name, CAST(coalesce(sum(s.total_revenue), 0) AS DECIMAL(20,2)) AS revenue
        FROM s JOIN warehouse w ON w.warehouse_id = s.warehouse_id GROUP BY w.warehouse_id, w.warehouse_name),
tot AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS g FROM per)
SELECT warehouse_id, false AS is_total, warehouse_name, revenue,
       CASE WHEN g <> 0 THEN CAST(revenue AS DOUBLE) / CAST(g AS DOUBLE) END AS share
FROM per, tot
UNION ALL
SELECT NULL, true, NULL, g, 1.0 FROM tot
"""

WAREHOUSE_PERFORMANCE_SQL = f"""
WITH {_S}, {_LATEST},
sa AS (SELECT warehouse_id, sum(units_sold) AS u, sum(total_revenue) AS r FROM s GROUP BY warehouse_id),
st AS (SELECT warehouse_id, sum(quantity) AS q, count(*) FILTER (WHERE quantity <= 50) AS low
       FROM latest GROUP BY warehouse_id),
j AS (SELECT w.warehouse_id, w.warehouse_name, CAST(coalesce(sa.u, 0) AS BIGINT) AS units_sold,
             CAST(coalesce(sa.r, 0) AS DECIMAL(20,2)) AS revenue, CAST(coalesce(st.q, 0) AS BIGINT) AS stock_on_hand,
             CAST(coalesce(st.low, 0) AS BIGINT) AS low_stock_pairs
      FROM warehouse w LEFT JOIN sa ON sa.warehouse_id = w.warehouse_id
      LEFT JOIN st ON st.warehouse_id = w.warehouse_id)
SELECT *, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM j
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH {_S},
per AS (SELECT product_id, count(*) AS n, sum(units_sold) AS u, sum(total_revenue) AS r FROM s GROUP BY product_id),
j AS (SELECT p.product_id, CAST(coalesce(per.n, 0) AS BIGINT) AS sale_count,
             CAST(coalesce(per.u, 0) AS BIGINT) AS units_sold, CAST(coalesce(per.r, 0) AS DECIMAL(20,2)) AS revenue,
             p.cost_price
      FROM products p LEFT JOIN per ON per.product_id = p.product_id)
SELECT product_id, sale_count, units_sold, revenue, CAST(units_sold * cost_price AS DECIMAL(31,2)) AS cost,
       CAST(revenue - units_sold * cost_price AS DECIMAL(32,2)) AS margin
FROM j
"""

SUPPLIER_DEPENDENCY_SQL = """
WITH n AS (SELECT product_id, count(*) AS k FROM product_suppliers GROUP BY product_id),
per AS (SELECT ps.supplier_id, count(*) AS supplied, count(*) FILTER (WHERE n.k = 1) AS sole
        FROM product_suppliers ps JOIN n ON n.product_id = ps.product_id GROUP BY ps.supplier_id)
SELECT s.supplier_id, s.supplier_name, CAST(coalesce(per.supplied, 0) AS BIGINT) AS products_supplied,
       CAST(coalesce(per.sole, 0) AS BIGINT) AS sole_source_products
FROM suppliers s LEFT JOIN per ON per.supplier_id = s.supplier_id
"""

REORDER_SUGGESTIONS_SQL = f"""
WITH c AS ({DAYS_OF_COVER_SQL}),
n AS (SELECT product_id, count(*) AS k FROM product_suppliers GROUP BY product_id)
SELECT c.product_id, c.warehouse_id, c.quantity, c.units_30d, c.daily_rate, c.lead_time,
       CAST(greatest(ceil(c.daily_rate * (c.lead_time + 7)) - greatest(coalesce(c.quantity, 0), 0), 0) AS BIGINT)
         AS suggested_units,
       CAST(coalesce(n.k, 0) AS BIGINT) AS supplier_count
FROM c LEFT JOIN n ON n.product_id = c.product_id
WHERE c.reorder
"""
