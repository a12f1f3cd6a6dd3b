"""Spelling variants against brute force over made-up words."""

import random

from pyspark.sql import functions as F

from shelfwise.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) < 2 and _one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items())


def test_variants_equal_brute_force(spark):
    rng, counts = random.Random(5), {}
    for _ in range(120):  # few letters, so that bigrams repeat and words lie close together
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 9)))
        counts[word] = rng.randint(500, 5_000)
        for _ in range(6):
            i, letter = rng.randrange(len(word)), rng.choice("abéz")
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])
            if len(word) >= 6:
                counts.setdefault(word, rng.randint(5, 900))
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = sorted(((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()), key=lambda r: r[0])
    assert rows == _expected(counts)
    assert any(r[1] and r[2] != r[1] for r in rows)  # some chains are longer than one step


def test_words_and_counts(spark):
    texts = [("Ärger, ÄRGER ärgerlich STRAßE straße x÷y 12abc34",), (None,), ("",), ("Straße " * 5_000,)]
    words = spark.createDataFrame(texts, "text string").select(F.explode(spelling.words_of(F.col("text"))).alias("word"))
    found = {r.word: r.n for r in spelling.frequent_words(words, least=1).collect()}
    assert found == {"ärgerlich": 1, "straße": 5_002}
    assert "ÄrgeR".translate(str.maketrans(spelling.UPPER, spelling.LOWER)) == "Ärger"
    empty = spelling.group_variants(spelling.frequent_words(words, least=10_000))
    assert empty.collect() == [] and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]
