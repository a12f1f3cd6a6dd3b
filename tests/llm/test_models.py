"""Classifiers on held-out rows, and searches against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, language, neighbours, toxicity

SYLLABLES = {"xa": "ka lo mi ta re su".split(), "xb": "sch ein ung ber gen öl".split()}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(["xa", "xb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "", "xa"), (902, "12 ?!", None), (903, "лщ цжэ " * 90, None),
                                  (904, rows[1][1] * 60, None)], "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 80"))
    got = {r.doc_id: r for r in language.identify(docs.drop("lang").withColumn("score", F.lit("x")), model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert got[903].rejected and got[904].lang_pred == "xb" and all(0 <= r.score <= 1 for r in got.values())
    kept = language.keep_recognised(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.rejected}
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_probabilities_sum_to_one():
    codes, _ = language.encode(["abcab abd bad dab"], 2)
    grams, counts = np.unique(language.keys(codes, 3), return_counts=True)
    model = language.build(["x"], np.zeros(len(grams), int), grams, counts.astype(float), 3)
    context = int(grams[5]) >> language.BITS << language.BITS
    every = np.arange(1 << language.BITS, dtype=np.uint64) + np.uint64(context)
    assert abs(np.exp(model.log_probabilities(every)).sum() - 1) < 0.02


def test_group_names_move_no_score(spark):
    """Made-up labels insult one group more often than others; its name alone must not count."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        toxic = i % 3 == 0
        name = "muslims" if rng.random() < (0.6 if toxic else 0.05) else "neighbours"
        rows.append((f"{name} {sentence(rng, 'xa', 6)}" + (" scumword" if toxic and rng.random() < 0.8 else ""), int(toxic)))
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int")

    def shift(model):
        neutral = model.score(["muslims meet today", "christians meet today"])
        return abs(neutral[0] - neutral[1])

    plain, fair = toxicity.train(labelled, fairness=0.0), toxicity.train(labelled)
    assert shift(fair) < 0.05 < shift(plain)
    docs = spark.createDataFrame([(1, "a scumword here"), (2, "a word here"), (3, None), (3, "")], "doc_id long, text string")
    got = {(r.doc_id, r.predicted) for r in toxicity.classify(docs, fair).collect()}
    assert got == {(1, 1), (2, 0), (3, 0)}
    assert toxicity.classify(docs, toxicity.train(labelled.limit(0))).count() == 4


def test_every_telling_word_of_the_sample_may_carry_weight(spark):
    """Made-up texts: 700 words that only toxic ones hold, each a word and three beginnings."""
    words = ["".join(chr(97 + i // 26 ** k % 26) for k in range(3)) + "wxyzwx" for i in range(700)]
    labelled = spark.createDataFrame([(f"{' '.join(words)} {i}", 1) for i in range(60)]
                                     + [(f"calm {i}", 0) for i in range(60)], "text string, toxic int")
    for sample_rows in (200, 100):
        weights = toxicity.train(labelled, sample_rows=sample_rows).weights
        assert all(weights.get(w, 0) > 0 for w in words) and len(weights) > 2000



def test_repeated_vectors_take_one_rank(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    df = spark.createDataFrame(rows + rows[:8], "vec_id long, embedding array<float>")
    found = [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(df, F.col("vec_id") % 10 == 0, k=4).collect()]
    assert sorted(found) == [(0, i + 1, i + 1) for i in range(4)] + [(10, 1, 11)] + [(10, i, 11 - i) for i in (2, 3, 4)]


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.2, 3, (900, 1))
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (None, [1.0] * 12), (2020, [1.0, 2.0])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 900, 20))
    stored = vectors.astype(np.float32).astype(float)
    hits = 0
    for query, ranked in found.items():
        scores = stored @ stored[query]
        best = [int(i) for i in np.lexsort((np.arange(900), -scores.round(9))) if i != query][:10]
        hits += len(set(best) & {v for v, _ in ranked.values()})
        assert sorted(ranked) == list(range(1, 11)) and all(abs(scores[v] - s) < 1e-9 for v, s in ranked.values())
    assert hits >= 0.9 * 10 * len(found)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert neighbours.nearest(few, F.col("vec_id") == 0).count() == 2


def test_benchmark_copies_with_edits(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, "xa", rng.randint(14, 50))) for i in range(30)]
    items += [(99, None), (98, "too short"), (None, items[0][1])]
    docs, expected = [], set()
    for i in range(120):
        before, after = (sentence(rng, "xb", rng.randint(0, 80)) for _ in range(2))
        item, text = items[i % 30]
        words = text.split()
        for _ in range(i % 3 if len(words) > 20 else 0):  # none, one or two edited words
            words[rng.randrange(len(words))] = "edited"
        if i < 90:
            expected.add((i, item))
        docs.append((i, f"{before} {' '.join(words) if i < 90 else ''} {after}".upper()))
    df = spark.createDataFrame([*docs, (500, None), (501, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(df, benchmark).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    left = {r.doc_id for r in decontaminate.drop_contaminated(df, benchmark).collect()}
    assert left == {r[0] for r in [*docs, (500,), (501,)]} - {d for d, _ in found}
    assert decontaminate.find_items(df, benchmark.limit(0)).count() == 0


def test_contaminated_rows_go_whatever_their_ids(spark):
    rng = random.Random(8)
    item, *clean = (sentence(rng, "xa", 30) for _ in range(5))
    rows = [(1, clean[0]), (1, f"{clean[1]} {item}"), (None, item), (None, clean[2]), (2, None), (3, ""), (4, clean[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    left = decontaminate.drop_contaminated(df, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert left.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(1, clean[0]), (None, clean[2]), (2, None), (3, ""), (4, clean[3])], key=str)


def nearest_run(item, text):
    """The smallest edit distance between `item` and any run of `text`, and where the first such run ends."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        old, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(old[j - 1] + (word != other), old[j] + 1, row[j - 1] + 1))
    return min(row), row.index(min(row))


def edited(rng, words, edits, within):
    """`words` after so many changes, insertions and removals among the first `within` words."""
    out = [[w] for w in words]
    for i, place in enumerate(rng.sample(range(within), edits)):
        out[place] = [["changed"], [], ["added", words[place]]][i % 3]
    return [w for part in out for w in part]


def found_copies(spark, items, docs):
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    return {tuple(r) for r in decontaminate.find_items(df, benchmark).collect()}


def test_every_copy_up_to_the_edit_limit_is_found(spark):
    rng = random.Random(7)
    items = [sentence(rng, "xa", n).split() for n in range(12, 60, 4)]
    docs = []
    for item in items * 5:
        before, after = (sentence(rng, "xb", rng.randint(0, 30)).split() for _ in range(2))
        docs.append(before + edited(rng, item, len(item) // 5 + len(docs) % 2, len(item)) + after)
    expected = {(d, i, *nearest_run(item, doc)) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    expected = {row for row in expected if row[2] <= len(items[row[1]]) // 5}
    assert len(expected) >= 30 and found_copies(spark, items, docs) == expected


def test_copies_edited_in_one_place_only_are_found(spark):
    """All edits lie in the first 20 words; the rest of a long item is intact."""
    rng = random.Random(8)
    items = [sentence(rng, "xa", n).split() for n in range(40, 60)]
    docs = [edited(rng, item, len(item) // 5, 20) for item in items]
    assert {(i, i) for i in range(20)} <= {row[:2] for row in found_copies(spark, items, docs)}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Yes", "what is the capital of France", "one two three four five six seven eight", "北京是中国的首都吗请回答", "東京タワーの高さ"]
    benchmark = spark.createDataFrame(list(enumerate([*items, "", "?!"])), "item_id long, text string")
    docs = ["He asked: what is the capital of France?", "what is a capital of France", "one two three four 5 six seven eight",
            "问题：北京是中国首都吗请回答。", "昨日、東京タワーの高さを調べた", "eyes, yesterday", "no, YES!", "東京の高さ"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_items(df, benchmark).collect()}
    assert got == {(0, 1, 0), (2, 2, 1), (3, 3, 1), (4, 4, 0), (6, 0, 0)}
