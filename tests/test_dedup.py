import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.plans import quality, sketches
from shelfwise.sources.tables import Tables

DAY = dt.datetime(2024, 1, 1)


def _tables(spark):
    """Small made-up tables; one reading and one sale are stored twice."""
    rows = {
        "products": [(1, "Pen", "SKU1", "office", None, None, "pc", 3, DAY)],
        "warehouse": [(1, "North", "Street 1", 1, DAY)],
        "inventory": [(i, 1, 1, 7, DAY) for i in (1, 2, 2)],
        "product_sales": [(i, 1, 1, DAY.date(), 4, DAY, Decimal(2), Decimal(8)) for i in (1, 2, 2)]}
    return Tables(spark, "unused", {n: spark.createDataFrame(r, schemas.TABLES[n]) for n, r in rows.items()})


ONE_PER_ID = {
    "deduplicated_sales": quality.deduplicated_sales,
    "approx_top_sellers": lambda t: t.sales("product_id"),
    "units_sold_quantiles": lambda t: t.sales("product_id", "units_sold"),
    "batch_ingest": lambda t: t.readings(),
}


@pytest.mark.parametrize("name", ONE_PER_ID)
def test_ids_are_shuffled_before_they_are_grouped(spark, name):
    """Grouping a scanned file first would hold all its rows in one task's memory."""
    rows = ONE_PER_ID[name](_tables(spark))
    before_shuffle = rows._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")
    assert before_shuffle[1] and "Aggregate" not in before_shuffle[2]
    assert rows.count() == 2


SPREAD = {
    "approx_top_sellers": lambda t: t.sales("product_id"),
    "units_sold_quantiles": sketches.units_sold_quantiles,
}


@pytest.mark.parametrize("name", SPREAD)
def test_partitions_are_not_merged(spark, name):
    """Merged ones hold more rows, and take more memory, the larger the table is."""
    products = [(i, f"Pen {i}", f"SKU{i}", "office", None, None, "pc", 3, DAY) for i in range(100)]
    sales = [(i, i, 1, DAY.date(), 4, DAY, Decimal(2), Decimal(8)) for i in range(100)]
    t = Tables(spark, "unused", {"products": spark.createDataFrame(products, schemas.TABLES["products"]),
                                 "product_sales": spark.createDataFrame(sales, schemas.TABLES["product_sales"])})
    assert SPREAD[name](t).select(F.spark_partition_id()).distinct().count() > 1
