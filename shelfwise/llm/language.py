"""Language identification by character models.

One interpolated Kneser-Ney model of letter sequences per language. Spark
counts every n-gram of all labelled texts; the models built from the counts
are sorted arrays of n-gram keys with a log-probability per language beside
each key, found by binary search. A text gets the language with the lowest
cross-entropy per letter. It is rejected if even that one is far above what
the language's own training text shows.

Letters are lower-cased, and any run of other characters counts as one gap. A
letter's code has 12 bits: exact up to U+07FF, hashed above. An n-gram's key
is its codes side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, slices

BITS = 12
GAP = 1
DISCOUNT = 0.75
#: A text is rejected if its cross-entropy exceeds its language's by this many standard errors.
REJECT_AT = 12.0
#: Letters beyond this number no longer narrow the standard error: long texts differ in topic, too.
STEADY = 400
#: Distinct n-grams a model may hold; a corpus with more needs a lower order.
MODEL_ROWS = 20_000_000


def letter_codes() -> np.ndarray:
    """The code of every character: 0 for what is not a letter."""
    codes = np.zeros(0x110000, np.uint16)
    for c in range(0x110000):
        if chr(c).isalpha():
            codes[c] = c if c < 2048 else 2048 + c * 40503 % 2048
    return codes


_CODES: list[np.ndarray] = []


def encode(texts: list[str], lead: int) -> tuple[np.ndarray, np.ndarray]:
    """The letter codes of all texts in a row, and where each text starts. A
    text starts with `lead` gaps, so that no n-gram reaches into the one before."""
    if not _CODES:
        _CODES.append(letter_codes())
    gaps, end = np.zeros(lead, np.uint32), np.zeros(1, np.uint32)
    points = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    lengths = np.fromiter(map(len, points), np.int64, len(points)) + lead + 1
    starts = np.cumsum(lengths) - lengths
    codes = _CODES[0][np.concatenate([x for p in points for x in (gaps, p, end)])]
    keep = codes > 0
    keep[1:] |= keep[:-1]
    leading = (starts[:, None] + np.arange(lead)).ravel()
    keep[leading] = True
    place = np.cumsum(keep) - 1
    return np.where(codes == 0, GAP, codes)[keep].astype(np.uint64), place[starts]


def keys(codes: np.ndarray, order: int) -> np.ndarray:
    """The key of the n-gram that ends at each position. The first `order` - 1
    positions reach back into gaps."""
    padded = np.concatenate([np.full(order - 1, GAP, np.uint64), codes])
    out = np.zeros(len(codes), np.uint64)
    for i in range(order):
        out = (out << np.uint64(BITS)) | padded[i:i + len(codes)]
    return out


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, rows = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(rows, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """(lang, gram, count) over every text of `docs` (text, lang)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                by_lang: dict[str, list[str]] = {}
                for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                    by_lang.setdefault(lang, []).append(text)
                for lang, texts in by_lang.items():
                    codes, starts = encode(texts, order - 1)
                    events = np.ones(len(codes), bool)
                    events[(starts[:, None] + np.arange(order - 1)).ravel()] = False
                    parts = held.setdefault(lang, [])
                    parts.append(np.unique(keys(codes, order)[events], return_counts=True))
                    if sum(len(g) for g, _ in parts[1:]) > 1_000_000:
                        held[lang] = [_merged(parts)]
        for lang, parts in held.items():
            grams, counts = _merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(len(grams), np.int64))), pa.array(grams.view(np.int64)),
                 pa.array(counts)], ["lang", "gram", "count"])

    return (docs.select("text", "lang").dropna().mapInArrow(counted, "lang string, gram long, count long")
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")))


@dataclass
class Model:
    """Per order, from the highest down to 1, sorted keys and their
    log-probabilities (keys by languages); `backoff` has the log-weight each
    context gives to the next lower order."""

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    mean: np.ndarray
    deviation: np.ndarray

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log-probability of each n-gram's last letter after the others, per language."""
        out = np.empty((len(grams), len(self.languages)), np.float32)
        order = len(self.grams)
        left, weight = np.arange(len(grams)), np.zeros((len(grams), len(self.languages)), np.float32)
        for level in range(order):
            if not len(left):
                break
            key = grams[left] & np.uint64((1 << BITS * (order - level)) - 1)
            at, hit = find(self.grams[level], key)
            out[left[hit]] = weight[hit] + self.logs[level][at[hit]]
            left, weight, key = left[~hit], weight[~hit], key[~hit]
            at, known = find(self.contexts[level], key >> np.uint64(BITS))
            weight[known] += self.backoff[level][at[known]]
        out[left] = weight - np.float32(np.log(1 << BITS))  # a letter never seen: one of all codes
        return out


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


def build(languages: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray, order: int) -> Model:
    """Interpolated Kneser-Ney models from the counts of all n-grams of the highest order."""
    size = len(languages)
    levels = []  # counts per order: the highest as they are, below the numbers of different letters before
    for level in range(order, 0, -1):
        found, rows = np.unique(gram, return_inverse=True)
        table = np.zeros((len(found), size))
        np.add.at(table, (rows, lang), count)
        levels.append((found, table))
        if level > 1:
            pairs = np.unique(np.stack([lang.astype(np.uint64), gram]), axis=1)
            lang, gram = pairs[0].astype(np.int64), pairs[1] & np.uint64((1 << BITS * (level - 1)) - 1)
            count = np.ones(len(gram))
    probability = np.zeros((0, size))
    grams, logs, contexts, backoff = [], [], [], []
    below: tuple[np.ndarray, np.ndarray] | None = None
    for found, table in reversed(levels):
        context, rows = np.unique(found >> np.uint64(BITS), return_inverse=True)
        total, kinds = np.zeros((len(context), size)), np.zeros((len(context), size))
        np.add.at(total, rows, table)
        np.add.at(kinds, rows, table > 0)
        share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        if below is None:
            lower = np.full((len(found), size), 1 / (1 << BITS))
        else:
            suffix = found & np.uint64((1 << BITS * len(grams)) - 1)
            lower = below[1][np.searchsorted(below[0], suffix)]
        probability = np.maximum(table - DISCOUNT, 0) / np.maximum(total[rows], 1) + share[rows] * lower
        below = found, probability
        grams.insert(0, found)
        logs.insert(0, np.log(probability).astype(np.float32))
        contexts.insert(0, context)
        backoff.insert(0, np.log(share).astype(np.float32))
    table, surprise = levels[0][1], -logs[0]
    letters = np.maximum(table.sum(axis=0), 1)
    mean = (table * surprise).sum(axis=0) / letters
    deviation = np.sqrt((table * (surprise - mean) ** 2).sum(axis=0) / letters)
    return Model(languages, grams, logs, contexts, backoff, mean, deviation)


def train(docs: DataFrame, order: int = 4) -> Model:
    """Models of every language in `docs` (text, lang), from all of its texts.
    Rows with a null text or language teach nothing."""
    counts = count_ngrams(docs, order).checkpoint()
    if counts.limit(MODEL_ROWS + 1).count() > MODEL_ROWS:
        raise ValueError(f"more than {MODEL_ROWS} n-grams: train with an order below {order}")
    table = counts.toArrow()
    names = np.array(table.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    lang = np.searchsorted(np.array(languages, object), names) if languages else np.zeros(0, np.int64)
    return build(languages, lang, table.column("gram").to_numpy().astype(np.int64).view(np.uint64),
                 table.column("count").to_numpy().astype(float), order)


def score(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per letter of each text in each language, in nats, and
    its number of letters and word ends."""
    order = len(model.grams)
    codes, starts = encode(texts, order - 1)
    logs = model.log_probabilities(keys(codes, order))
    logs[(starts[:, None] + np.arange(order - 1)).ravel()] = 0
    sums = np.add.reduceat(logs, starts, axis=0, dtype=np.float64)
    letters = np.diff(np.append(starts, len(codes))) - order + 1
    return -sums / np.maximum(letters, 1)[:, None], letters


def judge(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each text's language, or -1, its score, and whether it is rejected."""
    if not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
    entropy, letters = score(model, [t or "" for t in texts])
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(len(texts)), best]
    shares = 1 / np.exp(lowest[:, None] - entropy).sum(axis=1)
    errors = model.deviation[best] / np.sqrt(np.clip(letters, 1, STEADY))
    known = letters > 0
    return (np.where(known, best, -1), np.where(known, shares, 0.0),
            ~known | (lowest > model.mean[best] + REJECT_AT * errors))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of `docs`.

    `score` is the share of the chosen language among all, by likelihood per
    letter. A text that is null or has no letter gets `und`, score 0, and is
    rejected; so does every text if the model knows no language. Equal
    languages: the first by name. Only `doc_id` and `text` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batch: pa.RecordBatch) -> dict:
        best, shares, rejected = judge(shared.value, batch.column("text").to_pylist())
        names = [*shared.value.languages, "und"]
        return {"doc_id": batch.column("doc_id"), "lang_pred": [names[b] for b in best], "score": shares,
                "rejected": rejected}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), predicted,
                       "doc_id long, lang_pred string, score double, rejected boolean", by="text")


def keep_recognised(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` that `identify` does not reject, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                yield batch.filter(pa.array(~judge(shared.value, batch.column("text").to_pylist())[2]))

    return docs.mapInArrow(kept, docs.schema)
