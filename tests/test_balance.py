import datetime as dt
from decimal import Decimal

import pytest

from shelfwise import schemas
from shelfwise.plans import balance
from shelfwise.sources.tables import Tables
from tests.oracle import assert_matches_sql

CASES = [(balance.stock_reconciliation, balance.STOCK_RECONCILIATION_SQL),
         (balance.stock_transfer_plan, balance.STOCK_TRANSFER_PLAN_SQL),
         (balance.catalog_price_shortfall, balance.CATALOG_PRICE_SHORTFALL_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches_sql(job(Tables(spark, source)), source, sql)


def _tables(spark, **rows):
    """Tables with these rows, made up for the test, given as dicts; missing columns are NULL."""
    frames = {}
    for name in ("products", "warehouse", "inventory", "product_sales", "catalog_responses"):
        schema = schemas.TABLES[name]
        frames[name] = spark.createDataFrame(
            [tuple(row.get(c) for c in schema.fieldNames()) for row in rows.get(name, [])], schema)
    return Tables(spark, "/nonexistent", frames)


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def _readings(*rows):
    return [{"inventory_id": i, "product_id": p, "warehouse_id": w, "quantity": q, "created_at": at}
            for i, p, w, q, at in rows]


def test_reconciliation_over_days_without_readings(spark):
    # 100, sold 10 at the second reading's instant, 95 (5 received), then sold
    # 20 on a day without readings and 5 more, 60 (10 missing); later sales are open
    readings = _readings((1, 1, 1, 100, _at(1, 8)), (2, 1, 1, 95, _at(1, 9)), (3, 1, 1, 60, _at(4)),
                         (4, 1, 1, None, _at(5)), (5, 1, 2, 7, _at(1)), (6, 1, None, 7, _at(1)), (0, 1, 1, 3, _at(4)))
    sales = [{"sale_id": i, "product_id": 1, "warehouse_id": 1, "units_sold": u, "created_at": at}
             for i, u, at in [(1, 50, _at(1, 8)), (2, 10, _at(1, 9)), (3, 20, _at(3)), (4, 5, _at(4)), (5, None, _at(3)),
                              (6, 9, _at(6))]]
    t = _tables(spark, inventory=readings + readings[:1], product_sales=sales + sales[:3])
    assert [tuple(r) for r in balance.stock_reconciliation(t).collect()] == [(1, 1, 2, 100, 60, 35, 5, 10)]


def test_age_of_stock_deals_out_each_day_once(spark):
    # 30 arrive on day 1; 12 are sold and 22 arrive by day 3; of the 40 left, the oldest 18 are of day 1
    readings = _readings((1, 1, 1, 30, _at(1)), (2, 1, 1, 99, _at(3)), (3, 1, 1, 40, _at(3)), (4, 1, 1, None, _at(4)),
                         (5, 1, None, 7, _at(1)), (6, None, 1, 7, _at(1)), (7, 2, 1, 0, _at(1)), (8, 3, 1, 5, _at(2)))
    sales = [{"sale_id": i, "product_id": p, "warehouse_id": 1, "units_sold": u, "created_at": at}
             for i, p, u, at in [(1, 1, 12, _at(2)), (2, 1, -4, _at(2)), (3, 1, None, _at(3)), (4, 1, 8, _at(6)), (5, 4, 1, _at(1))]]
    t = _tables(spark, inventory=readings + readings[:3], product_sales=sales + sales[:2])
    age = balance.stock_age(t, dt.date(2024, 2, 1))
    assert sorted(map(tuple, age.collect())) == [(1, 1, "0–30 Days", 22), (1, 1, "31–60 Days", 18), (3, 1, "0–30 Days", 5)]
    # one shuffle to count each sale once, one by pair and day, one by pair
    for job in (balance.stock_age, balance.stock_reconciliation):
        assert job(t)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_transfers_follow_the_line_of_units(spark):
    # warehouse 1 lacks 61, 2 lacks 1; 3 and 4 spare 40 each, 5 neither lacks nor spares
    readings = _readings((1, 1, 1, -10, _at(1)), (2, 1, 2, 50, _at(1)), (3, 1, 3, 91, _at(1)), (4, 1, 4, 91, _at(1)),
                         (5, 1, 5, 51, _at(1)), (6, 2, 1, 0, _at(1)), (7, 1, 9, 900, _at(1)), (8, 1, 6, None, _at(1)))
    t = _tables(spark, inventory=readings, products=[{"product_id": 1}, {"product_id": 2}],
                warehouse=[{"warehouse_id": i} for i in range(1, 7)])
    assert sorted(map(tuple, balance.stock_transfer_plan(t).collect())) == [(1, 3, 1, 40), (1, 4, 1, 21), (1, 4, 2, 1)]


def test_sales_meet_the_last_price_of_their_day(spark):
    body = '{"products": [{"id": 1, "price": %s}]}'
    responses = [{"response_id": i, "fetched_at": at, "http_status": 200, "body": body % price}
                 for i, at, price in [(1, _at(2, 9), "3"), (2, _at(2, 8), "9"), (3, _at(4), '"4.005"'), (4, _at(5), '"x"')]]
    sales = [{"sale_id": i, "product_id": p, "sale_date": dt.date(2024, 1, day), "units_sold": u, "unit_price": Decimal(2),
              "created_at": _at(9)} for i, p, day, u in [(1, 1, 1, 5), (2, 1, 2, 1), (3, 1, 6, 10), (4, 2, 6, 1), (5, 3, 6, 1)]]
    t = _tables(spark, catalog_responses=responses, product_sales=sales + sales,
                products=[{"product_id": 1, "sku": "SKU-00001"}, {"product_id": 2, "sku": None}])
    assert [tuple(r) for r in balance.catalog_price_shortfall(t).collect()] == [
        (1, 2, Decimal("22.00"), Decimal("43.10"), Decimal("21.10"))]


def test_empty_tables(spark):
    for job, _ in CASES:
        assert job(_tables(spark)).count() == 0
