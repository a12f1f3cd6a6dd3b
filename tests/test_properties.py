import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_per_key
from shelfwise.plans import aging, stock
from shelfwise.sources.tables import Tables
from tests.oracle import rows_of_spark

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

readings = st.lists(
    st.tuples(st.integers(1, 40),                      # inventory_id
              st.one_of(st.none(), st.integers(1, 3)),  # product_id
              st.one_of(st.none(), st.integers(1, 2)),  # warehouse_id
              st.one_of(st.none(), st.integers(-5, 80)),  # quantity
              st.integers(0, 4)),                       # minutes after BASE: many ties
    min_size=1, max_size=30)


def _unique_ids(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)    # a repeated id is a copy of the first row
    return list(seen.values())


@SETTINGS
@given(readings)
def test_latest_per_key_equals_brute_force(spark, rows):
    rows = _unique_ids(rows)
    data = [(i, p, w, q, BASE + dt.timedelta(minutes=m)) for i, p, w, q, m in rows]
    df = spark.createDataFrame(data + data[:3], "inventory_id long, product_id long, warehouse_id long, "
                                                "quantity int, created_at timestamp")
    got = latest_per_key(df, ["product_id", "warehouse_id"], ["created_at", "inventory_id"])
    best = {}
    for r in data:
        key = (r[1], r[2])
        if key not in best or (r[4], r[0]) > (best[key][4], best[key][0]):
            best[key] = r
    expected = spark.createDataFrame(list(best.values()), df.schema).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_aging_totals_reconcile_with_readings(spark, odd_dir):
    t = Tables(spark, odd_dir)
    total = aging.inventory_aging(t).agg(F.sum("total_quantity")).first()[0]
    known = t.readings("product_id", "quantity").join(t.products.select("product_id"), "product_id", "left_semi")
    assert total == known.agg(F.sum("quantity")).first()[0]


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    before = rows_of_spark(stock.current_stock(t))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = t.with_tables(inventory=t.inventory.repartition(7), product_sales=t.product_sales.repartition(5))
        assert rows_of_spark(stock.current_stock(shuffled)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@SETTINGS
@given(readings, st.integers(0, 3))
def test_reading_changes_equal_plain_lag(spark, rows, day_spread):
    from shelfwise.plans import history
    rows = _unique_ids(rows)
    # minutes spread over a few days so runs cross day boundaries
    data = [(i, p, w, q, BASE + dt.timedelta(days=(m * day_spread) % 4, minutes=m)) for i, p, w, q, m in rows]
    schema = "inventory_id long, product_id long, warehouse_id long, quantity int, created_at timestamp"
    t = Tables(spark, "/nonexistent", {"inventory": spark.createDataFrame(data + data[:2], schema)})
    got = {r.inventory_id: (r.previous_inventory_id, r.previous_quantity, r.change)
           for r in history.reading_changes(t).collect()}
    expected = {}
    by_pair = {}
    for r in sorted(data, key=lambda r: (r[4], r[0])):
        prev = by_pair.get((r[1], r[2]))
        change = None if prev is None or prev[3] is None or r[3] is None else r[3] - prev[3]
        expected[r[0]] = (prev[0] if prev else None, prev[3] if prev else None, change)
        by_pair[(r[1], r[2])] = r
    assert got == expected
