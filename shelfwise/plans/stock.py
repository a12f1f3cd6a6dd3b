"""Current stock: the latest reading of every product and warehouse pair,
and the marts and listings built on it.

Plan shape of ``current_stock`` (the flagship mart):

* latest reading per pair: partial ``max_by`` aggregate on the raw readings
  (copies cannot change a maximum, so no de-duplicating shuffle);
* all-time sales per pair: one shuffle on ``sale_id`` to count each sale
  once, then a partial/final aggregate on the pair;
* both sides come out hash-partitioned on the pair, so their join adds no
  exchange; warehouse and location dimensions are tiny and left to the
  planner's size-checked broadcast;
* products drive the final left join on ``product_id``, where each product
  has at most one row per warehouse, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_date
from shelfwise.operators.latest import latest_per_key
from shelfwise.sources.tables import Tables

PAIR = ("product_id", "warehouse_id")
READING_ORDER = ("created_at", "inventory_id")
LOW_STOCK_THRESHOLD = 50

CURRENT_STOCK_COLUMNS = (
    "product_id", "product_name", "cost_price", "category", "selling_price", "quantity",
    "warehouse_id", "warehouse_name", "warehouse_address", "location_name",
    "total_units_sold", "total_revenue", "inventory_created_at")


def latest_readings(t: Tables) -> DataFrame:
    """Newest reading per (product_id, warehouse_id) as stored, ties to the
    greatest inventory_id; arrival order plays no part."""
    inv = t.inventory
    latest = latest_per_key(inv, PAIR, READING_ORDER, ["inventory_id", "quantity", "created_at"])
    return latest.select("inventory_id", "product_id", "warehouse_id", "quantity", "created_at")


def sales_totals_by_pair(t: Tables) -> DataFrame:
    """All-time units and revenue per (product_id, warehouse_id), each sale once."""
    sales = t.sales("product_id", "warehouse_id", "units_sold", "total_revenue")
    return sales.groupBy(*PAIR).agg(
        F.sum("units_sold").cast("bigint").alias("total_units_sold"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"))


def located_warehouses(t: Tables) -> DataFrame:
    """Warehouses with the name of their location (NULL when it has none)."""
    wh = t.warehouse.select("warehouse_id", "warehouse_name", "warehouse_address", "location_id")
    loc = t.warehouse_locations.select("location_id", "location_name")
    return wh.join(loc, "location_id", "left")


def _latest_with_sales(t: Tables) -> DataFrame:
    """Latest reading per pair with the pair's sales totals. Both are grouped
    by pair already, so joining them moves no rows."""
    latest = latest_readings(t).withColumnRenamed("warehouse_id", "reading_warehouse_id")
    totals = sales_totals_by_pair(t).withColumnRenamed("warehouse_id", "sales_warehouse_id")
    return latest.join(
        totals,
        (latest.product_id == totals.product_id) & (latest.reading_warehouse_id == totals.sales_warehouse_id),
        "left").drop(totals.product_id)


def _with_warehouses(t: Tables, pairs: DataFrame) -> DataFrame:
    """``pairs`` with their matched warehouse and location; sales totals only
    count through a matched warehouse."""
    joined = pairs.join(located_warehouses(t), F.col("reading_warehouse_id") == F.col("warehouse_id"), "left")
    known = F.col("warehouse_id").isNotNull()
    return joined.withColumns({c: F.when(known, F.col(c)) for c in ("total_units_sold", "total_revenue")})


def current_stock(t: Tables) -> DataFrame:
    """The stock mart: every product, with one row per warehouse pair it was
    read in (its latest reading) or one NULL-padded row if never stocked."""
    products = t.products.select("product_id", "product_name", "cost_price", "category", "selling_price")
    # names and addresses come last, so they cross no shuffle
    joined = _with_warehouses(t, products.join(_latest_with_sales(t), "product_id", "left"))
    return joined.select(
        "product_id", "product_name", "cost_price", "category", "selling_price", "quantity",
        "warehouse_id", "warehouse_name", "warehouse_address", "location_name",
        "total_units_sold", "total_revenue", F.col("created_at").alias("inventory_created_at"))


def at_or_below(df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD, column: str = "quantity") -> DataFrame:
    """Rows whose ``column`` is non-NULL and at most ``threshold`` (inclusive)."""
    return df.filter(F.col(column) <= F.lit(threshold))


def low_stock(t: Tables, threshold: int = LOW_STOCK_THRESHOLD, stock: DataFrame | None = None) -> DataFrame:
    """The low-stock mart: current-stock rows whose latest quantity is at or
    under the threshold. Filtering after the latest reading is chosen keeps a
    superseded low reading out."""
    return at_or_below(stock if stock is not None else current_stock(t), threshold)


def stocked_products_listing(t: Tables) -> DataFrame:
    """Every reading of a known product in a known warehouse that has a known
    location, with names and the location's creation time."""
    readings = t.readings("product_id", "warehouse_id", "quantity")
    products = t.products.select("product_id", "product_name")
    wh = t.warehouse.select("warehouse_id", "warehouse_name", "location_id")
    loc = t.warehouse_locations.select("location_id", "location_name", "created_at")
    joined = (readings.join(products, "product_id", "inner")
              .join(wh, "warehouse_id", "inner")
              .join(loc, "location_id", "inner"))
    return joined.select("inventory_id", "product_id", "product_name", "quantity", "warehouse_id",
                         "warehouse_name", "location_name", "created_at")


def enriched_readings(t: Tables) -> DataFrame:
    """Every reading with product, warehouse and location attributes."""
    readings = t.readings("product_id", "warehouse_id", "quantity", "created_at")
    products = t.products.select("product_id", "product_name", "category", "sku")
    wh = t.warehouse.select("warehouse_id", "warehouse_name", "location_id")
    loc = t.warehouse_locations.select("location_id", "location_name")
    joined = (readings.join(products, "product_id", "left")
              .join(wh, "warehouse_id", "left")
              .join(loc, "location_id", "left"))
    return joined.select(
        "inventory_id", "product_id", "warehouse_id", "quantity", "created_at",
        utc_date("created_at").alias("reading_date"), "product_name", "category", "sku",
        "warehouse_name", "location_id", "location_name")


def warehouses_per_product(t: Tables) -> DataFrame:
    """Exact number of distinct warehouses that ever held each product.
    Distinct pairs are collapsed map-side before the shuffle."""
    return t.inventory.groupBy("product_id").agg(
        F.count_distinct("warehouse_id").cast("bigint").alias("num_warehouses"))


def stocked_locations(t: Tables, stock: DataFrame | None = None) -> DataFrame:
    """Distinct location names in current stock (exact strings; NULL once)."""
    stock = stock if stock is not None else current_stock(t)
    return stock.select("location_name").distinct()


PREVIEW_ORDER = ("product_id", "warehouse_id", "inventory_created_at", "quantity")


def current_stock_preview(t: Tables, n: int = 20, stock: DataFrame | None = None) -> DataFrame:
    """The first ``n`` stock rows in a fixed order, numbered for display.
    ``limit`` after ``orderBy`` plans as a per-partition top-n and a merge."""
    stock = stock if stock is not None else current_stock(t)
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = stock.orderBy(*order).limit(n)
    # numbering runs over the n rows the limit kept
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(
        F.col("position").cast("int"), "product_id", "product_name", "warehouse_id", "warehouse_name",
        "location_name", "quantity", "total_units_sold", "inventory_created_at")


def low_stock_alert_table(t: Tables, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """One alert row per pair of a known product whose latest quantity is at or
    under the threshold, with product, threshold and warehouse location."""
    latest = at_or_below(latest_readings(t), threshold)
    products = t.products.select("product_id", "product_name")
    wh = located_warehouses(t).select("warehouse_id", "warehouse_name", "location_name")
    joined = (latest.join(products, "product_id", "inner")
              .join(wh, latest.warehouse_id == wh.warehouse_id, "left"))
    return joined.select(
        "inventory_id", latest.product_id, "product_name", "quantity",
        F.lit(threshold).cast("int").alias("threshold"), wh.warehouse_id, "warehouse_name",
        "location_name")


def write_low_stock_alerts(t: Tables, target: str, threshold: int = LOW_STOCK_THRESHOLD) -> None:
    """Replace the low_stock_alerts table at ``target``."""
    low_stock_alert_table(t, threshold).write.mode("overwrite").parquet(target)


def low_stock_suppliers(t: Tables, threshold: int = LOW_STOCK_THRESHOLD,
                        low: DataFrame | None = None) -> DataFrame:
    """Each low-stock row with every supplier linked to its product (or one
    row with NULL supplier columns when there is none)."""
    low = low if low is not None else low_stock(t, threshold)
    low = low.select("product_id", "product_name", "warehouse_id", "warehouse_name", "quantity")
    links = t.product_suppliers.select("product_id", "supplier_id")
    suppliers = t.suppliers.select("supplier_id", "supplier_name", "supplier_address")
    joined = low.join(links, "product_id", "left").join(suppliers, "supplier_id", "left")
    return joined.select("product_id", "product_name", "warehouse_id", "warehouse_name", "quantity",
                         "supplier_id", "supplier_name", "supplier_address")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job returns, used by the tests.
# Fact tables may hold exact copies, hence SELECT DISTINCT over them.
# ---------------------------------------------------------------------------

_LATEST_CTE = """
readings AS (SELECT DISTINCT * FROM inventory),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                 ORDER BY created_at DESC, inventory_id DESC) AS rn
    FROM readings) WHERE rn = 1)"""

_TOTALS_CTE = """
sales AS (SELECT DISTINCT * FROM product_sales),
totals AS (
  SELECT product_id, warehouse_id, CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
         CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue
  FROM sales GROUP BY product_id, warehouse_id)"""

LATEST_READINGS_SQL = f"""
WITH {_LATEST_CTE}
SELECT inventory_id, product_id, warehouse_id, quantity, created_at FROM latest
"""

SALES_TOTALS_BY_PAIR_SQL = f"""
WITH {_TOTALS_CTE}
SELECT * FROM totals
"""

CURRENT_STOCK_SQL = f"""
WITH {_LATEST_CTE}, {_TOTALS_CTE}
SELECT p.product_id, p.product_name, p.cost_price, p.category, p.selling_price, l.quantity,
       w.warehouse_id, w.warehouse_name, w.warehouse_address, wl.location_name,
       t.total_units_sold, t.total_revenue, l.created_at AS inventory_created_at
FROM products p
LEFT JOIN latest l ON l.product_id = p.product_id
LEFT JOIN warehouse w ON w.warehouse_id = l.warehouse_id
LEFT JOIN warehouse_locations wl ON wl.location_id = w.location_id
LEFT JOIN totals t ON t.product_id = p.product_id AND t.warehouse_id = w.warehouse_id
"""

LOW_STOCK_SQL = f"SELECT * FROM ({CURRENT_STOCK_SQL}) cs WHERE quantity <= 50"

STOCKED_PRODUCTS_LISTING_SQL = """
SELECT i.inventory_id, i.product_id, p.product_name, i.quantity, w.warehouse_id, w.warehouse_name,
       wl.location_name, wl.created_at
FROM (SELECT DISTINCT * FROM inventory) i
JOIN products p ON p.product_id = i.product_id
JOIN warehouse w ON w.warehouse_id = i.warehouse_id
JOIN warehouse_locations wl ON wl.location_id = w.location_id
"""

ENRICHED_READINGS_SQL = """
SELECT i.inventory_id, i.product_id, i.warehouse_id, i.quantity, i.created_at,
       CAST(timezone('UTC', i.created_at) AS DATE) AS reading_date,
       p.product_name, p.category, p.sku, w.warehouse_name, w.location_id, wl.location_name
FROM (SELECT DISTINCT * FROM inventory) i
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN warehouse w ON w.warehouse_id = i.warehouse_id
LEFT JOIN warehouse_locations wl ON wl.location_id = w.location_id
"""

WAREHOUSES_PER_PRODUCT_SQL = """
SELECT product_id, CAST(count(DISTINCT warehouse_id) AS BIGINT) AS num_warehouses
FROM inventory GROUP BY product_id
"""

STOCKED_LOCATIONS_SQL = f"SELECT DISTINCT location_name FROM ({CURRENT_STOCK_SQL}) cs"

LOW_STOCK_ALERT_TABLE_SQL = f"""
WITH {_LATEST_CTE}
SELECT l.inventory_id, l.product_id, p.product_name, l.quantity, 50 AS threshold,
       w.warehouse_id, w.warehouse_name, wl.location_name
FROM latest l
JOIN products p ON p.product_id = l.product_id
LEFT JOIN warehouse w ON w.warehouse_id = l.warehouse_id
LEFT JOIN warehouse_locations wl ON wl.location_id = w.location_id
WHERE l.quantity <= 50
"""

LOW_STOCK_SUPPLIERS_SQL = f"""
SELECT ls.product_id, ls.product_name, ls.warehouse_id, ls.warehouse_name, ls.quantity,
       ps.supplier_id, s.supplier_name, s.supplier_address
FROM ({LOW_STOCK_SQL}) ls
LEFT JOIN product_suppliers ps ON ps.product_id = ls.product_id
LEFT JOIN suppliers s ON s.supplier_id = ps.supplier_id
"""

CURRENT_STOCK_PREVIEW_SQL = f"""
WITH cs AS ({CURRENT_STOCK_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY product_id NULLS FIRST, warehouse_id NULLS FIRST,
                                   inventory_created_at NULLS FIRST, quantity NULLS FIRST) AS position FROM cs)
SELECT CAST(position AS INTEGER) AS position, product_id, product_name, warehouse_id, warehouse_name, location_name,
       quantity, total_units_sold, inventory_created_at
FROM o WHERE position <= 20
"""
