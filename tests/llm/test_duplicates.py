"""Near duplicates, repeated passages and boilerplate against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import lines, simhash, substrings

SCHEMA = "doc_id long, text string, bits string, row string"


def made_up_documents():
    """Invented texts with near copies, odd white space, nulls, empty texts and repeated rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 2, 60, 300, 300, 2000)]
    texts = base + [base[3] + " more", base[3].replace("w1", "W1"), "two\tnew\n" + base[4], base[5], None, "", "  \n ",
                    "é ü 日本 " * 30, base[2] + " " + base[2]]
    rows = [(i * 3, t, "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, base[3], None, None), (1000, base[3][:-3], "x", "y")]


def brute_components(rows, radius):
    bits = [simhash.simhash(t.encode() if t is not None else None) for _, t, *_ in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    least = {}
    for (doc, *_), g in zip(rows, group):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return Counter((doc, f"{b:016x}", least.get(g)) for (doc, *_), b, g in zip(rows, bits, group))


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_documents()
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, got.collect())) == brute_components(rows, 3)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_documents()
    kept = simhash.one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "bits", "row"]
    expected = {doc for doc, _, group in brute_components(rows, 3) if doc == group}
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == expected


def test_one_row_of_each_group_stays(spark):
    """Made-up rows that share an id, have none, or are repeated whole."""
    rng = random.Random(9)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(400)], k=80)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a.upper()), (2, a), (None, a), (None, b), (None, b), (None, b.upper()), (1, c), (7, d), (7, d)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, r.text.lower()) for r in simhash.one_per_group(df).collect())
    assert kept == Counter([(1, a), (None, b), (1, c), (7, d)])


def test_columns_named_like_helpers_are_kept(spark):
    rows = [(1, "a b c d\nx", "p"), (2, "a b c d\nx", "q"), (3, "e f g\nh", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _ROW string")
    for name in ("_drop", "_site", "_rest", "_host", "_kept"):
        df = df.withColumn(name, F.col("_ROW"))
    assert sorted(map(tuple, simhash.one_per_group(df).collect())) == sorted(map(tuple, df.filter("doc_id != 2").collect()))
    left = lines.drop_boilerplate(df.withColumn("host", F.lit("h")), "host", "text", max_share=0.4, min_pages=1)
    assert {(r.doc_id, r.text, r._drop, r._site, r._rest) for r in left.collect()} == {
        (1, "", "p", "p", "p"), (2, "", "q", "q", "q"), (3, "", None, None, None)}  # two different pages, so any line is on half


def test_crowded_buckets_lose_no_link(spark):
    """With buckets split into tiny parts, the groups are the same."""
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**62, 3)
    bits = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centre for a, b in rng.integers(0, 62, (60, 2))}
    heads = spark.createDataFrame([(b, i) for i, b in enumerate(sorted(bits))], "bits long, node long")

    def groups(crowd):
        found = simhash.bipartite_components(simhash.near_links(heads, 3, crowd=crowd), "node", "hub")
        return sorted(map(tuple, found.collect()))

    assert groups(7) == groups(10_000) != []


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert lines.drop_boilerplate(none, "row", "text").count() == 0


@pytest.mark.parametrize("length", [5, 35])
def test_repeated_passages_equal_brute_force(spark, length):
    rows = made_up_documents()
    words = [(t or "").encode().split() for _, t, *_ in rows]
    seen = Counter(b" ".join(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    expected = Counter()
    for (doc, *_), w in zip(rows, words):
        keep = [True] * len(w)
        for i in range(len(w) - length + 1):
            if seen[b" ".join(w[i:i + length])] > 1:
                keep[i:i + length] = [False] * length
        text = b" ".join(x for x, k in zip(w, keep) if k).decode()
        expected[doc, len(w), len(w) - sum(keep), hashlib.md5(text.encode()).hexdigest()] += 1
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA), length)
    assert Counter(map(tuple, got.withColumn("text", F.md5("text")).collect())) == expected


def test_boilerplate_is_relative_to_its_host(spark):
    pages = [("a", f"Menu\npage {i}\n\nend {i}") for i in range(9)] + [("b", f"page {i}\nMenu") for i in range(1)]
    pages += [("b", f"other {i}") for i in range(9)] + [("a", "copied line")] * 9 + [("a", None), (None, "Menu")]
    df = spark.createDataFrame([(h, t, 7) for h, t in pages], "host string, text string, n_lines int")
    got = Counter((r.host, r.text, r.n_dropped) for r in
                  lines.drop_boilerplate(df, "host", "text", max_share=0.5, min_pages=3).collect())
    assert got["a", "page 3\n\nend 3", 1] == 1 and got["b", "page 0\nMenu", 0] == 1
    assert got["a", "copied line", 0] == 9 and got["a", None, 0] == 1 and got[None, "Menu", 0] == 1
    assert sum(got.values()) == len(pages)


def test_boilerplate_share_holds_on_small_hosts(spark):
    """Three of 50 pages are above the share, two are not; a host of one page has no boilerplate."""
    pages = [("a", f"page {i}" + "\nMenu" * (i < 3) + "\nrare" * (i < 2)) for i in range(50)] + [("b", "alone")]
    df = spark.createDataFrame(pages, "host string, text string")
    got = {(r.host, r.text) for r in lines.drop_boilerplate(df, "host", "text").collect()}
    assert got == {(h, t.replace("\nMenu", "")) for h, t in pages}
