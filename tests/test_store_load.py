"""Whole loads: equal to storing them one by one, whole after an interruption, and a mart that follows them."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from shelfwise import schemas
from shelfwise.plans import stock_refresh
from shelfwise.sources.tables import Tables
from tests.load_model import outcomes

NAMES = ("warehouse_locations", "warehouse", "suppliers", "products", "product_suppliers")


def _model(t, loads):
    tables = {name: [r.asDict() for r in t.table(name).collect()] for name in NAMES}
    return sorted(outcomes(tables, [r.asDict(recursive=True) for r in loads.collect()]))


def _got(df):
    return sorted(tuple(r) for r in df.collect())


def _made_up_loads(spark, count, seed):
    """Loads made up for the test, over so few names that most of them depend on earlier ones."""
    rng = random.Random(seed)
    day = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

    def some(make, most):
        return None if rng.random() < 0.05 else [None if rng.random() < 0.05 else make() for _ in range(rng.randint(0, most))]

    def name(kind, n=14):
        return None if rng.random() < 0.04 else f"{kind}{rng.randrange(n)}"

    def price():
        return rng.choice([None, Decimal("2.50"), Decimal("9999999.00"), Decimal("-1.00"), *[Decimal("3.00")] * 9])

    rows = [(i, day + dt.timedelta(minutes=rng.randrange(count)), some(lambda: f"place{rng.randrange(5)}", 3),
             some(lambda: (name("depot", 60), "street", name("place", 5)), rng.random() < 0.5), some(lambda: (name("maker", 60), None), 1),
             some(lambda: (name("sku"), name("title", 40), "General", None, price(), "pcs", 3), 3),
             some(lambda: (f"sku{rng.randrange(14)}", f"maker{rng.randrange(60)}"), rng.random() < 0.1),
             some(lambda: (name("sku"), name("depot", 60), 5), rng.random() < 0.2),
             some(lambda: (name("sku"), None, day.date(), rng.choice([1, 2, 20, None])), 1)) for i in range(count)]
    return spark.createDataFrame(rows, schemas.STORE_LOADS).checkpoint()


def test_report_compares_only_pairs_that_loads_touched(spark, sf_small, scratch, monkeypatch):
    compared, newest = [], stock_refresh._newest_rows
    monkeypatch.setattr(stock_refresh, "_newest_rows", lambda rows, *columns: compared.append(rows) or newest(rows, *columns))
    base = Tables(spark, sf_small)
    touched = stock_refresh.store_and_refresh(base.store_loads, base, scratch).count()
    pairs = [rows.select("product_id", "read_warehouse_id").distinct().count() for rows in compared]
    assert len(pairs) == 2 and 0 < max(pairs) <= touched
