import pytest
from pyspark.sql import functions as F

from shelfwise.plans import stock
from shelfwise.sources.jdbc import read_in_id_slices, slice_conditions
from shelfwise.sources.tables import Tables


def test_slices_are_even_and_cover_everything(spark, scratch):
    """Ids with large gaps and some missing ones: every row is in one slice, and slices are about equal."""
    ids = [*range(1_000), *range(10**9, 10**9 + 3_000), *range(10**12, 10**12 + 10**8, 10**5)]
    rows = spark.createDataFrame([(i,) for i in ids] + [(None,)] * 5, "sale_id long")
    rows.write.parquet(f"{scratch}/sales")
    got = read_in_id_slices(spark, f"{scratch}/sales", rows.schema, "sale_id", 8)
    assert got.count() == rows.count() and got.exceptAll(rows).isEmpty()
    starts = rows.agg(F.percentile_approx("sale_id", [i / 8 for i in range(1, 8)])).first()[0]
    sizes = [rows.filter(condition).count() for condition in slice_conditions("sale_id", starts)]
    assert len(sizes) == 8 and sum(sizes) == rows.count() and max(sizes) < 2 * min(sizes)
    assert slice_conditions("sale_id", []) == ["1 = 1"]


def test_writers_round_trip(spark, odd_dir, scratch):
    from shelfwise.plans import quality
    t = Tables(spark, odd_dir)
    quality.write_deduplicated_sales(t, f"{scratch}/sales")
    back = spark.read.parquet(f"{scratch}/sales").drop("load_date")
    assert back.select(*t.product_sales.columns).exceptAll(quality.deduplicated_sales(t)).count() == 0
    assert back.count() == t.product_sales.select("sale_id").distinct().count()
    stock.write_low_stock_alerts(t, f"{scratch}/alerts")
    assert spark.read.parquet(f"{scratch}/alerts").count() == stock.low_stock_alert_table(t).count()


def test_jdbc_custom_schema_text():
    from shelfwise import schemas
    from shelfwise.sources.jdbc import custom_schema
    text = custom_schema(schemas.PRODUCT_SALES)
    assert text.startswith("sale_id BIGINT, product_id BIGINT") and "unit_price DECIMAL(10,2)" in text
    assert "created_at TIMESTAMP" in text and "sale_date DATE" in text
