"""Groups the spelling variants of a corpus: words one edit apart, each led to
the much more frequent word that it most likely stands for.

Two words one edit apart share most of their bigrams. With all bigrams ranked
from rare to common, the *prefix* of a word is its three rarest, ties included;
one edit changes at most two bigrams. Of the prefix, two *pivots* are chosen
that do not overlap, the cheapest such pair, found by dynamic programming; one
edit changes at most one of them. So of two words one edit apart, the one whose
prefix ends at the rarer bigram has a pivot in the prefix of the other, moved
by at most one place. Only pairs that meet this way are compared.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

#: Letters of a word: A to Z and U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rarest bigrams of a word that one edit cannot all change.
PREFIX = 3

#: How the place of a bigram and the length of its word change with one edit elsewhere in the word.
MOVES = ((0, -1), (0, 0), (0, 1), (-1, -1), (1, 1))


def words_of(text: Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)), lambda w: F.translate(w, UPPER, LOWER))


def pivots(grams: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Of (place, rank, bigram) by place, two that do not overlap, with the smallest sum of ranks."""
    single = before = best = None  # the cheapest gram so far, without the latest one, and the cheapest pair
    for i, gram in enumerate(grams):
        apart = before if i and grams[i - 1][0] == gram[0] - 1 else single
        if apart and (best is None or apart[1] + gram[1] < best[0][1] + best[1][1]):
            best = (apart, gram)
        before = single
        if single is None or gram[1] < single[1]:
            single = gram
    return list(best)


def _grams(words: DataFrame) -> DataFrame:
    """(word, gram, place, pivot, last): the prefix bigrams of each word."""
    pairs = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    # two letters each: about 8,000 bigrams at most, however many words there are
    counts = pairs.groupBy("gram").count().orderBy("count", "gram").select("gram").collect()
    rank = {row.gram: i for i, row in enumerate(counts)}

    def choose(batches):
        for batch in batches:
            out = {"word": [], "gram": [], "place": [], "pivot": [], "last": []}
            for word in batch.column("word").to_pylist():
                grams = [(i, rank[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
                last = sorted(gram[1] for gram in grams)[PREFIX - 1]
                prefix = [gram for gram in grams if gram[1] <= last]
                chosen = pivots(prefix)
                for gram in prefix:
                    for column, value in zip(out, (word, gram[2], gram[0], gram in chosen, last)):
                        out[column].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("word", pa.string()), ("gram", pa.string()), ("place", pa.int32()), ("pivot", pa.bool_()),
                ("last", pa.int32())]))

    return words.select("word").mapInArrow(choose, "word string, gram string, place int, pivot boolean, last int")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs one edit apart, both ways, among distinct ``word``s
    of four letters or more."""
    grams = _grams(words).withColumn("length", F.length("word")).checkpoint()
    moves = F.array(*[F.struct(F.lit(p).alias("place"), F.lit(n).alias("length")) for p, n in MOVES])
    sought = grams.filter("pivot").withColumn("move", F.explode(moves)).select(
        "gram", (F.col("place") + F.col("move.place")).alias("place"),
        (F.col("length") + F.col("move.length")).alias("length"), F.col("word").alias("a"), F.col("last").alias("last_a"))
    met = sought.join(grams.select("gram", "place", "length", F.col("word").alias("b"), F.col("last").alias("last_b")),
                      ["gram", "place", "length"])
    pairs = met.filter((F.col("last_a") <= F.col("last_b")) & (F.col("a") != F.col("b"))
                       & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(
        F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*").distinct()


def group_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words and how often
    each occurs (``word``, ``n``), of four letters or more.

    ``form`` is the most frequent word one edit away, ties to the smallest in
    code-point order, if it occurs at least ``times`` as often; ``root`` is
    where following the forms ends. An empty table gives an empty result.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= times * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")).checkpoint()
    # forms grow more frequent by `times` each, so chains are short; each round doubles the steps taken
    steps = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = steps.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")).checkpoint()
        steps = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def frequent_words(words: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """(word, n): the distinct ``word``s of at least ``letters`` letters that occur at least ``least`` times."""
    long_enough = words.select("word").filter(F.length("word") >= letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
