"""A small hand-worked case for the four marts, checked value by value.

Readings 2 and 3 tie on the latest time; reading 5 is low but superseded;
ages include -1, 30, 31, 60, 61, 90 and 91 days; sales 1 and 2 fan out
against readings 2 and 3; sale 3 matches a reading only by sale date; sale 4
is of a product never stocked. Names and prices are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import aging, stock
from shelfwise.sources.tables import Tables

AS_OF = dt.date(2024, 4, 30)


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture
def golden(spark):
    t0 = _ts("2024-01-01 00:00:00")
    frames = {
        "warehouse_locations": spark.createDataFrame(
            [(1, "North", t0), (2, "South", t0)], "location_id long, location_name string, created_at timestamp"),
        "warehouse": spark.createDataFrame(
            [(1, "Alpha", "a", 1, t0), (2, "Beta", "b", 2, t0), (3, "Gamma", "c", None, t0)],
            "warehouse_id long, warehouse_name string, warehouse_address string, location_id long, "
            "created_at timestamp"),
        "products": spark.createDataFrame(
            [(1, "Apples", "SKU-00001", "Fruit", Decimal("1.20"), Decimal("2.00"), "kg", 3, t0),
             (2, "Milk", "SKU-00002", "Dairy", Decimal("2.10"), Decimal("3.00"), "ltr", 2, t0),
             (3, "Rice", "SKU-00003", "Grain", Decimal("7.00"), Decimal("10.00"), "kg", 5, t0)],
            "product_id long, product_name string, sku string, category string, cost_price decimal(10,2), "
            "selling_price decimal(10,2), unit string, lead_time int, created_at timestamp"),
        "inventory": spark.createDataFrame(
            [(1, 1, 1, 100, _ts("2024-03-31 09:00:00")), (2, 1, 1, 80, _ts("2024-04-30 09:00:00")),
             (3, 1, 1, 50, _ts("2024-04-30 09:00:00")), (4, 1, 2, 51, _ts("2024-03-30 23:59:59")),
             (5, 2, 1, 10, _ts("2024-01-31 09:00:00")), (6, 2, 1, 200, _ts("2024-03-01 09:00:00")),
             (7, 2, 3, 20, _ts("2024-01-30 09:00:00")), (8, 2, 2, 70, _ts("2024-02-29 09:00:00")),
             (9, 2, 2, 60, _ts("2024-05-01 09:00:00"))],
            "inventory_id long, product_id long, warehouse_id long, quantity int, created_at timestamp"),
        "product_sales": spark.createDataFrame(
            [(1, 1, 1, dt.date(2024, 4, 10), 5, _ts("2024-04-30 09:00:00"), Decimal("2.00"), Decimal("10.00")),
             (2, 1, 1, dt.date(2024, 4, 29), 3, _ts("2024-04-30 11:00:00"), Decimal("2.50"), Decimal("7.50")),
             (3, 2, 1, dt.date(2024, 3, 1), 4, _ts("2024-03-02 09:00:00"), Decimal("3.00"), Decimal("12.00")),
             (4, 3, 1, dt.date(2024, 4, 30), 2, _ts("2024-04-30 09:00:00"), Decimal("10.00"), Decimal("20.00"))],
            "sale_id long, product_id long, warehouse_id long, sale_date date, units_sold int, "
            "created_at timestamp, unit_price decimal(10,2), total_revenue decimal(10,2)"),
    }
    return Tables(spark, "/nonexistent", frames)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_current_stock(golden):
    cols = ["product_id", "warehouse_id", "location_name", "quantity", "total_units_sold", "total_revenue"]
    assert _rows(stock.current_stock(golden), cols) == sorted([
        (1, 1, "North", 50, 8, Decimal("17.50")), (1, 2, "South", 51, None, None),
        (2, 1, "North", 200, 4, Decimal("12.00")), (2, 2, "South", 60, None, None),
        (2, 3, None, 20, None, None), (3, None, None, None, None, None)], key=repr)


def test_low_stock(golden):
    assert _rows(stock.low_stock(golden), ["product_id", "warehouse_id", "quantity"]) == [(1, 1, 50), (2, 3, 20)]


def test_inventory_aging(golden):
    got = _rows(aging.inventory_aging(golden, as_of=AS_OF), ["product_id", "aging_bucket", "total_quantity"])
    assert got == sorted([(1, "0–30 Days", 230), (1, "31–60 Days", 51), (2, "0–30 Days", 60),
                          (2, "31–60 Days", 200), (2, "61–90 Days", 80), (2, "90+ Days", 20),
                          (3, "90+ Days", None)], key=repr)


DAILY_COLS = ["warehouse_id", "product_id", "date_only", "total_inventory_qty", "total_sales_qty",
              "inventory_value", "avg_unit_price"]
D = dt.date
