import math

import pytest

from shelfwise.operators.components import bipartite_components
from shelfwise.plans import sketches
from shelfwise.sources.tables import Tables
from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_warehouses_within_five_percent(spark, request, which):
    source = request.getfixturevalue(which)
    got = {r.product_id: r.approx_warehouses for r in
           sketches.approx_warehouses_per_product(Tables(spark, source)).collect()}
    exact = dict(duck(source).sql(sketches.WAREHOUSES_PER_PRODUCT_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for pid, n in exact.items():
        assert abs(got[pid] - n) <= round(0.05 * n), (pid, got[pid], n)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_units_sold_quantiles_within_rank_tolerance(spark, request, which):
    source = request.getfixturevalue(which)
    values: dict = {}
    for pid, u in duck(source).sql(sketches.UNITS_SOLD_VALUES_SQL).fetchall():
        values.setdefault(pid, []).append(u)
    rows = sketches.units_sold_quantiles(Tables(spark, source)).collect()
    assert {r.product_id for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.product_id])
        n = len(v)
        assert r.sale_count == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert got in v[lo - 1:hi], (r.product_id, q, got, v[lo - 1:hi])


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_top_sellers_cover_every_heavy_product(spark, request, which):
    source = request.getfixturevalue(which)
    got = {r.product_id: r.approx_sales for r in sketches.approx_top_sellers(Tables(spark, source)).collect()}
    exact = duck(source).sql(sketches.TOP_SELLERS_EXACT_SQL).fetchall()
    total = exact[0][2]
    counts = {pid: c for pid, c, _ in exact}
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert pid in got
        if c < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * total


def _brute_components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, s in links:
        a, b = find(("p", p)), find(("s", s))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for p, s in links:
        groups.setdefault(find(("p", p)), (set(), set()))
        groups[find(("p", p))][0].add(p)
        groups[find(("p", p))][1].add(s)
    out = {}
    for products, suppliers in groups.values():
        for p in products:
            out[p] = (min(products), len(products), len(suppliers))
    return out


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_supplier_components_match_union_find(spark, request, which):
    source = request.getfixturevalue(which)
    links = duck(source).sql("SELECT product_id, supplier_id FROM product_suppliers").fetchall()
    expected = _brute_components(links)
    got = {r.product_id: (r.component_id, r.component_products, r.component_suppliers)
           for r in sketches.supplier_link_components(Tables(spark, source)).collect()}
    assert got == expected


def test_components_follow_a_long_chain(spark):
    # product i links suppliers i and i+1: one chain of 60 products
    links = [(i, i) for i in range(60)] + [(i, i + 1) for i in range(60)] + [(100, 500), (101, 500), (102, 7000)]
    df = spark.createDataFrame(links, "p long, s long")
    got = {r.p: r.component for r in bipartite_components(df, "p", "s").collect()}
    assert all(got[i] == 0 for i in range(60))
    assert got[100] == 100 and got[101] == 100 and got[102] == 102
