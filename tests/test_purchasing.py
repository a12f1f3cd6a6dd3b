"""The purchase plan against its SQL, and the forecast against what was sold later."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import balance, purchasing
from shelfwise.sources.tables import Tables
from tests.oracle import assert_matches_sql, rows_of_spark


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_purchase_plan_and_stock_age_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    t = Tables(spark, source)
    assert_matches_sql(purchasing.purchase_plan(t), source, purchasing.PURCHASE_PLAN_SQL)
    assert_matches_sql(balance.stock_age(t), source, balance.STOCK_AGE_SQL)


def test_forecast_beats_repeating_the_last_weeks(spark, sf_mid):
    t = Tables(spark, sf_mid)
    forecast = purchasing.demand_forecast(t)
    sales = t.sales("product_id", "units_sold", "sale_date", "created_at")
    known = F.col("created_at") < F.lit("2024-05-01T00:00:00Z").cast("timestamp")
    both = forecast.join(sales.groupBy("product_id").agg(
        F.sum(F.when(F.col("sale_date").between("2024-05-01", "2024-05-28"), F.col("units_sold"))).alias("truth"),
        F.sum(F.when(known & (F.col("created_at") >= F.lit("2024-04-03T00:00:00Z").cast("timestamp")),
                     F.col("units_sold"))).alias("simple")), "product_id", "left").collect()
    assert len(both) == t.products.count() and all(r.forecast_units >= 0 for r in both)

    def error(guess):
        return sum(abs(math.log1p(max(guess(r) or 0, 0)) - math.log1p(max(r.truth or 0, 0))) for r in both)

    assert error(lambda r: r.forecast_units) < 0.9 * error(lambda r: r.simple)
    earlier = t.with_tables(product_sales=t.product_sales.filter(known).unionByName(t.product_sales.filter(known).limit(100)))
    assert rows_of_spark(purchasing.demand_forecast(earlier)) == rows_of_spark(forecast)
