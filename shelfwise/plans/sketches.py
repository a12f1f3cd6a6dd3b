"""Approximate statistics for dashboards over long histories, and supply
link components.

HyperLogLog sketches and counts per value are mergeable partial aggregates:
each map task builds a small summary of its rows and only the summaries are
shuffled, however many readings or sales a product has. Quantiles come from
counts per value: percentile summaries save nothing where a task holds few
sales of each product, and then cost far more than the sales themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.components import bipartite_components
from shelfwise.session import stored_once
from shelfwise.sources.tables import Tables

# 2**14 HLL registers: relative standard error about 0.8%, so a 5% error is
# beyond six standard errors; small counts stay in the sketch's exact list mode.
HLL_LG_K = 14


def approx_warehouses_per_product(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct warehouses that ever held each product."""
    g = t.inventory.groupBy("product_id").agg(F.hll_sketch_agg("warehouse_id", lg_k).alias("_sketch"))
    return g.select("product_id", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_warehouses"))


def units_sold_quantiles(t: Tables) -> DataFrame:
    """Sale count, median and 90th percentile of units per sale, per known
    product. Each quantile is the smallest value that its share of sales reaches."""
    s = t.sales("product_id", "units_sold", where=F.col("units_sold").isNotNull())
    counts = s.groupBy("product_id", "units_sold").agg(F.count(F.lit(1)).alias("_n"))
    # a given number of partitions: merged ones would hold more rows as sales grow
    partitions = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.join(t.products.select("product_id"), "product_id", "left_semi").repartition(partitions, "product_id")
    product = Window.partitionBy("product_id")
    ranked = counts.select("product_id", "units_sold", F.sum("_n").over(product.orderBy("units_sold")).alias("_rank"),
                           F.sum("_n").over(product).alias("sale_count"))

    def quantile(percent: int):
        return F.min(F.when(F.col("_rank") * 100 >= F.col("sale_count") * percent, F.col("units_sold"))).cast("int")

    return ranked.groupBy("product_id").agg(F.max("sale_count").alias("sale_count"), quantile(50).alias("p50"),
                                            quantile(90).alias("p90"))


def approx_top_sellers(t: Tables, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all sale rows. Counts per product
    are partial aggregates (one row per product and map task cross the
    shuffle), so the exact count costs no more than a sketch here."""
    per = stored_once(t.sales("product_id").groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("approx_sales")))
    total = per.agg(F.sum("approx_sales")).scalar()
    return per.filter(F.col("product_id").isNotNull() & (F.col("approx_sales") >= total * F.lit(share)))


def supplier_link_components(t: Tables) -> DataFrame:
    """Per linked product: its component through shared suppliers (named by
    the smallest product id), with the component's product and supplier counts."""
    links = t.product_suppliers.select("product_id", "supplier_id")
    comp = bipartite_components(links, "product_id", "supplier_id")
    sizes = links.join(comp, "product_id").groupBy("component").agg(
        F.count_distinct("product_id").cast("bigint").alias("component_products"),
        F.count_distinct("supplier_id").cast("bigint").alias("component_suppliers"))
    return comp.join(sizes, "component").select(
        "product_id", F.col("component").alias("component_id"), "component_products", "component_suppliers")


# Exact statements of what the approximate jobs estimate; tests check the
# estimates against these within each job's stated error.
WAREHOUSES_PER_PRODUCT_EXACT_SQL = """
SELECT product_id, count(DISTINCT warehouse_id) AS approx_warehouses FROM inventory GROUP BY product_id
"""

TOP_SELLERS_EXACT_SQL = """
WITH s AS (SELECT DISTINCT * FROM product_sales),
n AS (SELECT count(*) AS total FROM s)
SELECT product_id, count(*) AS approx_sales, min(n.total) AS total FROM s, n
WHERE product_id IS NOT NULL GROUP BY product_id
"""

UNITS_SOLD_VALUES_SQL = """
SELECT s.product_id, s.units_sold FROM (SELECT DISTINCT * FROM product_sales) s
JOIN products p ON p.product_id = s.product_id WHERE s.units_sold IS NOT NULL
"""
