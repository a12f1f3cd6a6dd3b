"""A toxicity classifier that does not lean on mentions of groups.

Logistic regression over the words a text contains and their beginnings,
which stand for all forms of an inflected word. Labelled texts that name a
group (an identity term) get a counterfactual: the same text with each such
term swapped for another. Training penalises every change of score between the
two, so a group's name alone moves no score, however often the group is
insulted in the training data.

Word counts come from every labelled text. The regression itself is fitted on
a bounded sample of them, and only words in the sample can get a weight, so the
sample also bounds the size of the classifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches
from shelfwise.session import checkpoint_dir

WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts the regression is fitted on.
SAMPLE_ROWS = 20_000
#: It uses every word of theirs that is this unevenly spread over the two labels (in standard errors).
LEAST_SPREAD = 6.0
#: Weight of the counterfactual penalty and of the penalty on large weights.
FAIRNESS = 10.0
RIDGE = 1e-4
#: Names of groups, each line's terms standing in for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


def swaps(groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> dict[str, str]:
    """The stand-in of each identity term: the next of its line."""
    return {term: line[(i + 1) % len(line)] for line in groups for i, term in enumerate(line)}


def words_of(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def features(words: set[str]) -> set[str]:
    """The words, and the first 3, 5 and 7 letters of longer ones, marked by a hyphen."""
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in (3, 5, 7)))


@dataclass
class Classifier:
    weights: dict[str, float]
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        known = self.weights.keys()
        total = np.array([sum(sorted(self.weights[w] for w in known & features(words_of(t)))) for t in texts])
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def word_spread(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many texts of `labelled` (text, toxic) of either label each word occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(features(words_of(text)))
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[1][w] for w in words]),
                                              pa.array([counts[0][w] for w in words])], ["word", "toxic", "clean"])

    return (labelled.mapInArrow(counted, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit(rows: list[list[int]], swapped: list[list[int]], toxic: np.ndarray, size: int,
        fairness: float = FAIRNESS, steps: int = 600) -> np.ndarray:
    """Weights of `size` words and, last, the bias: gradient descent with
    momentum on logistic loss plus `fairness` times the mean squared change
    of score (before the logistic curve) between a text and its counterfactual."""
    def flat(lists):
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
                np.array([i for x in lists for i in x], np.int64))

    count = len(rows)
    row, word = flat(rows)
    pairs = [i for i in range(count) if rows[i] != swapped[i]]
    before, after = flat([rows[i] for i in pairs]), flat([swapped[i] for i in pairs])
    weights, speed = np.zeros(size + 1), np.zeros(size + 1)
    # no step larger than the curvature of the loss allows
    swapped_words = sum(len(set(rows[i]) ^ set(swapped[i])) for i in pairs)
    rate = count / ((len(word) + count) / 4 + 2 * fairness * swapped_words)
    for _ in range(steps):
        score = np.bincount(row, weights[word], count) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        slope = np.append(np.bincount(word, error[row], size), error.sum()) / count + RIDGE * np.append(weights[:-1], 0)
        if pairs:
            change = (np.bincount(after[0], weights[after[1]], len(pairs)) -
                      np.bincount(before[0], weights[before[1]], len(pairs)))
            slope[:-1] += 2 * fairness / count * (np.bincount(after[1], change[after[0]], size) -
                                                  np.bincount(before[1], change[before[0]], size))
        speed = 0.9 * speed - rate * slope
        weights = weights + speed
    return weights


def train(labelled: DataFrame, fairness: float = FAIRNESS, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
          sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """A classifier from `labelled` (text, toxic: 0 or 1). Rows with nulls
    teach nothing. Without both labels every text gets their overall rate.
    The rows are stored once, as three jobs read them."""
    checkpoint_dir(labelled.sparkSession)
    labelled = (labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
                .filter("toxic IN (0, 1)").checkpoint())
    size = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    ones, zeros = size.get(1, 0), size.get(0, 0)
    bias = float(np.log((ones + 0.5) / (zeros + 0.5)))
    if not ones or not zeros:
        return Classifier({}, bias)
    both = (F.col("toxic") + F.col("clean")) / (ones + zeros)
    uneven = F.abs(F.col("toxic") / ones - F.col("clean") / zeros) / F.sqrt(both * (1 - both) * (1 / ones + 1 / zeros))
    order = F.xxhash64("text")
    last = labelled.select(order.alias("order")).orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
    sampled = labelled.filter(order <= last)
    telling = (word_spread(labelled).filter(both < 1).withColumn("uneven", uneven)
               .filter(F.col("uneven") >= LEAST_SPREAD))
    if ones + zeros > sample_rows:
        telling = telling.join(word_spread(sampled).select("word"), "word", "left_semi")
    words = [r["word"] for r in telling.orderBy(F.desc("uneven"), "word").collect()]
    swap = swaps(groups)
    place = {w: i for i, w in enumerate(dict.fromkeys([*words, *sorted(features(set(swap)))]))}

    def described(batch: pa.RecordBatch) -> dict:
        found = [words_of(t) for t in batch.column("text").to_pylist()]
        return {"order": batch.column("order"), "toxic": batch.column("toxic"),
                "words": [sorted(place[w] for w in features(f) & place.keys()) for f in found],
                "swapped": [sorted(place[w] for w in features({swap.get(w, w) for w in f}) & place.keys())
                            for f in found]}

    sample = map_batches(sampled.withColumn("order", order), described,
                         "order long, toxic int, words array<int>, swapped array<int>")
    rows = sample.orderBy("order", "toxic").limit(sample_rows).toArrow()
    weights = fit(rows.column("words").to_pylist(), rows.column("swapped").to_pylist(),
                  rows.column("toxic").to_numpy().astype(float), len(place), fairness)
    return Classifier({w: float(weights[i]) for w, i in place.items() if weights[i]}, float(weights[-1]))


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs`: the probability that
    its text is toxic, and 1 from 0.5 on. A null text scores like an empty one.
    Only `doc_id` and `text` are read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> dict:
        score = shared.value.score([t or "" for t in batch.column("text").to_pylist()])
        return {"doc_id": batch.column("doc_id"), "score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scored, "doc_id long, score double, predicted int")
