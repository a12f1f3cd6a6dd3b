"""Data-quality reports over the stored tables: declared rules, foreign
keys, stored copies, recomputed revenue, pricing and sales the stock mart
cannot show."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_date
from shelfwise.functions.money import MONEY_TYPE, fits_money, line_amount
from shelfwise.operators.dedup import one_per_id
from shelfwise.operators.rules import orphan_rows, rule_violations, stored_copies
from shelfwise.sources.sinks import LOAD_DAY
from shelfwise.sources.tables import Tables


def sales_rules() -> dict[str, F.Column]:
    """The sales table's declared rules, each true when a row fails it."""
    amount = line_amount("units_sold", "unit_price")
    return {
        "null_sale_date": F.col("sale_date").isNull(),
        "negative_units": F.col("units_sold") < 0,
        "negative_price": F.col("unit_price") < 0,
        "revenue_overflow": ~fits_money(amount),
    }


def sales_rule_violations(t: Tables) -> DataFrame:
    """Sales breaking the table's rules, with every reason."""
    s = t.sales("sale_date", "units_sold", "unit_price")
    return rule_violations(s, ["sale_id"], sales_rules())


def revenue_recompute_check(t: Tables) -> DataFrame:
    """Sales whose stored revenue differs from units x unit price."""
    s = t.sales("units_sold", "unit_price", "total_revenue")
    computed = line_amount("units_sold", "unit_price")
    out = s.select("sale_id", "units_sold", "unit_price", "total_revenue", computed.alias("computed_revenue"))
    out = out.filter(~F.col("total_revenue").eqNullSafe(F.col("computed_revenue")))
    return out.withColumn("fits", fits_money("computed_revenue"))


def sales_pricing(t: Tables) -> DataFrame:
    """Price each sale from the catalogue; the landed price is the fallback
    only when the product is unknown. Revenue is NULL when it does not fit."""
    s = t.sales("product_id", "units_sold", "unit_price")
    p = t.products.select(F.col("product_id").alias("pid"), "selling_price")
    j = s.join(p, s.product_id == p.pid, "left")
    found = F.col("pid").isNotNull()
    price = F.when(found, F.col("selling_price")).otherwise(F.col("unit_price"))
    amount = line_amount("units_sold", price)
    return j.select("sale_id", "product_id", "units_sold", found.alias("product_found"),
                    price.cast(MONEY_TYPE).alias("unit_price"),
                    F.when(fits_money(amount), amount.cast(MONEY_TYPE)).alias("total_revenue"))


def deduplicated_sales(t: Tables) -> DataFrame:
    """The sales table with each sale_id once and nothing else changed."""
    return one_per_id(t.product_sales, "sale_id")


def write_deduplicated_sales(t: Tables, target: str) -> None:
    """Replace the table at ``target`` with the sales, each sale_id once,
    laid out by load day."""
    (deduplicated_sales(t).withColumn(LOAD_DAY, utc_date("created_at"))
     .write.mode("overwrite").partitionBy(LOAD_DAY).parquet(target))


def duplicate_fact_rows(t: Tables) -> DataFrame:
    """Fact ids stored more than once, with copy counts and whether they agree."""
    inv = stored_copies(t.inventory, "inventory_id").select(
        F.lit("inventory").alias("table_name"), F.col("inventory_id").alias("row_id"), "copies", "identical")
    sales = stored_copies(t.product_sales, "sale_id").select(
        F.lit("product_sales").alias("table_name"), F.col("sale_id").alias("row_id"), "copies", "identical")
    return inv.unionByName(sales)


def orphan_references(t: Tables) -> DataFrame:
    """Foreign-key values pointing at no parent row, across the retail tables."""
    checks = []

    def add(child: DataFrame, table: str, row_id: str, fk: str, parent: DataFrame, parent_key: str):
        o = orphan_rows(child.select(row_id, fk) if row_id != fk else child.select(fk), fk, parent, parent_key)
        checks.append(o.select(F.lit(table).alias("child_table"), F.col(row_id).cast("bigint").alias("row_id"),
                               F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("fk_value")))

    add(t.warehouse, "warehouse", "warehouse_id", "location_id", t.warehouse_locations, "location_id")
    add(t.product_suppliers, "product_suppliers", "product_id", "product_id", t.products, "product_id")
    add(t.product_suppliers, "product_suppliers", "product_id", "supplier_id", t.suppliers, "supplier_id")
    for table, row_id in (("inventory", "inventory_id"), ("product_sales", "sale_id")):
        # both references of a fact row are checked together, so the facts are
        # read once for their distinct values and once for the rows of the orphans
        both = F.array(*[F.struct(F.lit(fk).alias("fk_column"), F.col(fk).alias("fk_value"))
                         for fk in ("product_id", "warehouse_id")])
        refs = t.table(table).select(F.lit(table).alias("child_table"), F.col(row_id).alias("row_id"), F.inline(both))
        parents = reduce(DataFrame.unionByName, [
            parent.select(F.lit(fk).alias("fk_column"), F.col(fk).alias("fk_value"))
            for parent, fk in ((t.products, "product_id"), (t.warehouse, "warehouse_id"))])
        values = refs.select("fk_column", "fk_value").dropna().distinct()
        missing = values.join(parents, ["fk_column", "fk_value"], "left_anti")
        checks.append(refs.join(missing, ["fk_column", "fk_value"], "left_semi").select(
            "child_table", "row_id", "fk_column", "fk_value"))
    return reduce(DataFrame.unionByName, checks).distinct()


def unattached_sales(t: Tables) -> DataFrame:
    """Sales per (product_id, warehouse_id) that the stock mart cannot show:
    unknown product or warehouse, or a pair never read. Sales are totalled
    per pair first; attachment depends only on the pair."""
    s = t.sales("product_id", "warehouse_id", "units_sold", "total_revenue")
    per = s.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"))
    pairs = t.inventory.select("product_id", "warehouse_id").distinct()
    attached = (pairs.join(t.products.select("product_id"), "product_id", "left_semi")
                .join(t.warehouse.select("warehouse_id"), "warehouse_id", "left_semi"))
    return per.join(attached, ["product_id", "warehouse_id"], "left_anti").select(
        "product_id", "warehouse_id", "sale_count", "units", "revenue")


_LIMIT = "99999999.99"

SALES_RULE_VIOLATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM product_sales),
v AS (SELECT sale_id, list_sort(list_filter([
        CASE WHEN sale_date IS NULL THEN 'null_sale_date' END,
        CASE WHEN units_sold < 0 THEN 'negative_units' END,
        CASE WHEN unit_price < 0 THEN 'negative_price' END,
        CASE WHEN abs(units_sold * unit_price) > {_LIMIT} THEN 'revenue_overflow' END],
        lambda x: x IS NOT NULL)) AS violations
      FROM s)
SELECT * FROM v WHERE len(violations) > 0
"""

REVENUE_RECOMPUTE_CHECK_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM product_sales),
c AS (SELECT sale_id, units_sold, unit_price, total_revenue,
             CAST(CAST(units_sold AS DECIMAL(10,0)) * unit_price AS DECIMAL(21,2)) AS computed_revenue FROM s)
SELECT *, abs(computed_revenue) <= {_LIMIT} AS fits FROM c
WHERE total_revenue IS DISTINCT FROM computed_revenue
"""

SALES_PRICING_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM product_sales),
j AS (SELECT s.sale_id, s.product_id, s.units_sold, p.product_id IS NOT NULL AS product_found,
             CASE WHEN p.product_id IS NOT NULL THEN p.selling_price ELSE s.unit_price END AS unit_price
      FROM s LEFT JOIN products p ON p.product_id = s.product_id)
SELECT sale_id, product_id, units_sold, product_found, unit_price,
       CASE WHEN abs(CAST(units_sold AS DECIMAL(10,0)) * unit_price) <= {_LIMIT}
            THEN CAST(CAST(units_sold AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) END AS total_revenue
FROM j
"""

DEDUPLICATED_SALES_SQL = "SELECT DISTINCT * FROM product_sales"

DUPLICATE_FACT_ROWS_SQL = """
SELECT 'inventory' AS table_name, inventory_id AS row_id, count(*) AS copies,
       count(DISTINCT (inventory_id, product_id, warehouse_id, quantity, created_at)) = 1 AS identical
FROM inventory GROUP BY inventory_id HAVING count(*) >= 2
UNION ALL
SELECT 'product_sales', sale_id, count(*),
       count(DISTINCT (sale_id, product_id, warehouse_id, sale_date, units_sold, created_at, unit_price,
                       total_revenue)) = 1
FROM product_sales GROUP BY sale_id HAVING count(*) >= 2
"""

ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'warehouse' AS child_table, warehouse_id AS row_id, 'location_id' AS fk_column, location_id AS fk_value
  FROM warehouse WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM warehouse_locations)
  UNION ALL
  SELECT 'product_suppliers', product_id, 'product_id', product_id FROM product_suppliers
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL
  SELECT 'product_suppliers', product_id, 'supplier_id', supplier_id FROM product_suppliers
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
  UNION ALL
  SELECT 'inventory', inventory_id, 'product_id', product_id FROM inventory
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL
  SELECT 'inventory', inventory_id, 'warehouse_id', warehouse_id FROM inventory
  WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse)
  UNION ALL
  SELECT 'product_sales', sale_id, 'product_id', product_id FROM product_sales
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL
  SELECT 'product_sales', sale_id, 'warehouse_id', warehouse_id FROM product_sales
  WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse))
"""

UNATTACHED_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM product_sales),
att AS (SELECT DISTINCT i.product_id, i.warehouse_id FROM inventory i
        JOIN products p ON p.product_id = i.product_id JOIN warehouse w ON w.warehouse_id = i.warehouse_id)
SELECT s.product_id, s.warehouse_id, count(*) AS sale_count, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
FROM s LEFT JOIN att ON att.product_id = s.product_id AND att.warehouse_id = s.warehouse_id
WHERE att.product_id IS NULL
GROUP BY s.product_id, s.warehouse_id
"""
