import pytest

from shelfwise.plans import history, quality
from shelfwise.sources.tables import Tables
from tests.oracle import assert_matches_sql

CASES = [
    (quality.sales_rule_violations, quality.SALES_RULE_VIOLATIONS_SQL),
    (quality.revenue_recompute_check, quality.REVENUE_RECOMPUTE_CHECK_SQL),
    (quality.sales_pricing, quality.SALES_PRICING_SQL),
    (quality.deduplicated_sales, quality.DEDUPLICATED_SALES_SQL),
    (quality.duplicate_fact_rows, quality.DUPLICATE_FACT_ROWS_SQL),
    (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.unattached_sales, quality.UNATTACHED_SALES_SQL),
    (history.stock_as_of, history.STOCK_AS_OF_SQL),
    (history.daily_closing_stock, history.DAILY_CLOSING_STOCK_SQL),
    (history.reading_changes, history.READING_CHANGES_SQL),
    (history.late_arrivals, history.LATE_ARRIVALS_SQL),
    (history.stockout_days, history.STOCKOUT_DAYS_SQL),
    (history.stock_turnover, history.STOCK_TURNOVER_SQL),
    (history.latest_reading_ties, history.LATEST_READING_TIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quality_and_history_match_reference_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches_sql(job(Tables(spark, source)), source, sql)


def test_sales_rule_cases(spark):
    import datetime as dt
    from decimal import Decimal
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    d = dt.date(2024, 1, 1)
    # made-up sales covering each rule: a rule fails only when it is false
    rows = [(1, 1, 1, d, -1, ts, Decimal("2.00"), None), (2, 1, 1, d, 0, ts, Decimal("2.00"), None),
            (3, 1, 1, d, None, ts, Decimal("2.00"), None), (4, 1, 1, None, 1, ts, Decimal("2.00"), None),
            (5, 1, 1, d, 1000000, ts, Decimal("100.00"), None), (6, 1, 1, d, 1, ts, Decimal("-1.00"), None),
            (7, 1, 1, None, -2, ts, Decimal("-1.00"), None)]
    sales = spark.createDataFrame(rows, "sale_id long, product_id long, warehouse_id long, sale_date date, "
                                        "units_sold int, created_at timestamp, unit_price decimal(10,2), "
                                        "total_revenue decimal(10,2)")
    t = Tables(spark, "/nonexistent", {"product_sales": sales})
    got = {r.sale_id: r.violations for r in quality.sales_rule_violations(t).collect()}
    assert got == {1: ["negative_units"], 4: ["null_sale_date"], 5: ["revenue_overflow"], 6: ["negative_price"],
                   7: ["negative_price", "negative_units", "null_sale_date"]}


def test_sales_pricing_cases(spark):
    import datetime as dt
    from decimal import Decimal
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    products = spark.createDataFrame([(1, "A", "SKU-00001", "X", None, Decimal("3.00"), "kg", 1, ts),
                                      (2, "B", "SKU-00002", "X", None, None, "kg", 1, ts)],
                                     "product_id long, product_name string, sku string, category string, "
                                     "cost_price decimal(10,2), selling_price decimal(10,2), unit string, "
                                     "lead_time int, created_at timestamp")
    sales = spark.createDataFrame([(1, 1, 1, None, 2, ts, Decimal("9.99"), None),
                                   (2, 2, 1, None, 2, ts, Decimal("9.99"), None),
                                   (3, 99, 1, None, 2, ts, Decimal("150.00"), None)],
                                  "sale_id long, product_id long, warehouse_id long, sale_date date, units_sold int, "
                                  "created_at timestamp, unit_price decimal(10,2), total_revenue decimal(10,2)")
    t = Tables(spark, "/nonexistent", {"product_sales": sales, "products": products})
    got = {r.sale_id: (r.product_found, r.unit_price, r.total_revenue) for r in quality.sales_pricing(t).collect()}
    assert got == {1: (True, Decimal("3.00"), Decimal("6.00")), 2: (True, None, None),
                   3: (False, Decimal("150.00"), Decimal("300.00"))}
