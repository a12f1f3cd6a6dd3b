import pytest

from shelfwise.plans import stock
from shelfwise.sources.tables import Tables
from tests.oracle import assert_matches_sql

CASES = [
    (stock.latest_readings, stock.LATEST_READINGS_SQL),
    (stock.sales_totals_by_pair, stock.SALES_TOTALS_BY_PAIR_SQL),
    (stock.current_stock, stock.CURRENT_STOCK_SQL),
    (stock.low_stock, stock.LOW_STOCK_SQL),
    (stock.stocked_products_listing, stock.STOCKED_PRODUCTS_LISTING_SQL),
    (stock.enriched_readings, stock.ENRICHED_READINGS_SQL),
    (stock.warehouses_per_product, stock.WAREHOUSES_PER_PRODUCT_SQL),
    (stock.stocked_locations, stock.STOCKED_LOCATIONS_SQL),
    (stock.low_stock_alert_table, stock.LOW_STOCK_ALERT_TABLE_SQL),
    (stock.low_stock_suppliers, stock.LOW_STOCK_SUPPLIERS_SQL),
    (stock.current_stock_preview, stock.CURRENT_STOCK_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stock_jobs_match_reference_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches_sql(job(Tables(spark, source)), source, sql)


def test_low_stock_is_subset_of_current_stock(spark, sf_small):
    t = Tables(spark, sf_small)
    cs = stock.current_stock(t)
    low = stock.low_stock(t, stock=cs)
    assert low.exceptAll(cs).count() == 0
    assert low.filter("quantity > 50 OR quantity IS NULL").count() == 0


def test_current_stock_adds_warehouse_names_last(spark, sf_small):
    """Joined earlier, every pair's names and addresses would be shuffled with it."""
    plan = stock.current_stock(Tables(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "reading_warehouse_id" in last_join
