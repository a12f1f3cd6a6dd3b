import datetime as dt
from shelfwise.operators.loads import assign_keys, insert_if_absent, unique_violations


def test_insert_if_absent_first_row_wins(spark):
    # made-up locations: a stored one, a repeat within the batch and a NULL key
    existing = spark.createDataFrame([(1, "North")], "location_id long, location_name string")
    batch = spark.createDataFrame([(10, "North", 1), (11, "South", 2), (12, "South", 1), (13, None, 0),
                                   (14, "East", 5)], "location_id long, location_name string, seq int")
    got = insert_if_absent(existing, batch, ["location_name"], ["seq"]).orderBy("location_name").collect()
    assert [(r.location_name, r.location_id) for r in got] == [
        (None, 13), ("East", 14), ("South", 12)]
    again = insert_if_absent(existing.unionByName(batch.select("location_id", "location_name")), batch,
                             ["location_name"], ["seq"])
    assert [r.location_id for r in again.collect()] == [13]  # no name equals a NULL one


def test_unique_violations(spark):
    existing = spark.createDataFrame([("A",), ("B",), (None,)], "name string")
    batch = spark.createDataFrame([("B",), ("C",), ("C",), (None,)], "name string")
    got = {r.name: r.rows for r in unique_violations(existing, batch, ["name"]).collect()}
    assert got == {"B": 2, "C": 2}


def test_assign_keys(spark):
    existing = spark.createDataFrame([(5,), (9,)], "id long")
    batch = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "name string, seq int")
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    got = assign_keys(existing, batch, "id", ["seq"], ts).orderBy("id").collect()
    assert [(r.id, r.name) for r in got] == [(10, "a"), (11, "b"), (12, "c")]
    assert all(r.created_at is not None for r in got)
