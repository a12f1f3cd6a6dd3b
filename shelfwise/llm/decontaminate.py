"""Benchmark passages in training documents, edited copies included.

A copy within `k` word edits of an item holds at least one of any `k + 1`
pieces the item is cut into unchanged, as an edit touches one piece at most.
So the pieces of all items are looked up at every word of the documents, and
where one is found, the words around it are compared with the whole item by
edit distance. This finds every copy within the limit, wherever its edits lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, slices
from shelfwise.llm.words import run_hashes, word_hashes

#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese. Each is a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
                      "\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
WORD = re.compile(r"[^\W_]+")
#: A copy may differ from its item in this share of the item's words.
EDITS = 0.2
#: Shorter items, edited, can't be told from common phrases: only exact copies count.
MIN_EDITED = 8
#: Items handled in one pass over the documents.
BLOCK = 50_000
#: Places of pieces, and cells of an edit distance table, handled at a time.
PLACES = 1 << 18
CELLS = 1 << 20
#: Stands between texts, and for the words before and after them.
GAP = np.zeros(1, np.uint64)


def split_words(text: str) -> np.ndarray:
    """The hashes of a text's words, in any case."""
    return word_hashes(WORD.findall(UNSPACED.sub(r" \g<0> ", text.lower())))


def edit_limit(words: int) -> int:
    """How many word edits a copy of an item of so many words may have."""
    return int(EDITS * words) if words >= MIN_EDITED else 0


def closest(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest edit distance between the item and any run of
    the text, and where the first such run ends."""
    ahead = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), len(ahead)), np.int32)
    for i, word in enumerate(items.T):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + (texts != word[:, None]), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - ahead, axis=1) + ahead
    return row.min(axis=1), row.argmin(axis=1)


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers `first`, `first + 1`, ... of each row, `counts` of them, in one array."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


class Index:
    """The items of one block: their words, and the hashes of their pieces in order."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item, split_words(text)) for item, text in items]
        split = [(item, words) for item, words in split if len(words)]
        self.ids = [item for item, _ in split]
        self.lengths = np.array([len(words) for _, words in split], np.int64)
        self.limits = np.array([edit_limit(n) for n in self.lengths.tolist()], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.words = np.concatenate([words for _, words in split] or [GAP])
        item = np.repeat(np.arange(len(split)), self.limits + 1)
        number = ranges(np.zeros(len(split), np.int64), self.limits + 1)
        shift = number * self.lengths[item] // (self.limits[item] + 1)
        size = (number + 1) * self.lengths[item] // (self.limits[item] + 1) - shift
        self.tables = []
        for length in np.unique(size).tolist():
            chosen = np.flatnonzero(size == length)
            signs = run_hashes(self.words, length)[self.begins[item[chosen]] + shift[chosen]]
            order = np.argsort(signs, kind="stable")
            ends = np.zeros(1 << 18, bool)  # the last bits of all hashes, to pass over most words quickly
            ends[signs & np.uint64(len(ends) - 1)] = True
            self.tables.append((length, signs[order], item[chosen][order], shift[chosen][order], ends))

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """(text number, item, edits, first word after the copy) of each item found in each text, once."""
        split = [split_words(t) for t in texts]
        words = np.concatenate([x for w in split for x in (w, GAP)] or [GAP])
        begins = np.cumsum([0] + [len(w) + 1 for w in split])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for length, signs, items, shifts, ends in self.tables:
            found = run_hashes(words, length)
            near = np.flatnonzero(ends[found & np.uint64(len(ends) - 1)])
            first = np.searchsorted(signs, found[near])
            counts = np.searchsorted(signs, found[near], side="right") - first
            for part in np.array_split(np.flatnonzero(counts), 1 + counts.sum() // PLACES):
                piece = ranges(first[part], counts[part])
                at = np.repeat(near[part], counts[part])
                text = np.searchsorted(begins, at, side="right") - 1
                # copies that start close to each other are compared at once
                start = (at - begins[text] - shifts[piece]) // (self.limits[items[piece]] + 1)
                for copy in self._compare(words, begins, np.unique(np.stack([text, items[piece], start]), axis=1)):
                    best[copy[:2]] = min(best.get(copy[:2], copy[2:]), copy[2:])
        return [(text, self.ids[item], *copy) for (text, item), copy in sorted(best.items())]

    def _compare(self, words: np.ndarray, begins: np.ndarray, places: np.ndarray):
        """(text, item, edits, end) of the places (text, item, start) that hold a copy within the limit."""
        lengths = self.lengths[places[1]]
        for length in np.unique(lengths).tolist():
            limit = edit_limit(length)
            width = length + 3 * limit + 1
            same = places[:, lengths == length]
            for text, item, start in np.array_split(same, 1 + same.shape[1] * width // CELLS, axis=1):
                start = start * (limit + 1) - limit
                at = (begins[text] + start)[:, None] + np.arange(width)
                inside = (at >= begins[text][:, None]) & (at < begins[text + 1][:, None])
                around = np.where(inside, words[np.where(inside, at, 0)], GAP)
                edits, end = closest(self.words[self.begins[item][:, None] + np.arange(length)], around)
                near = edits <= limit
                yield from zip(*(x[near].tolist() for x in (text, item, edits, start + end)))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, end_word): each benchmark item found in each
    document, with the number of word edits between them and the document's
    word after which the closest copy ends.

    Letters and digits make words, in any case. Items under `MIN_EDITED` words
    are found where exactly their words follow each other; items with a null
    id, a null text or no word are never found. Repeated items are found each,
    repeated documents a row each. Documents without a copy have no row.
    Only doc_id, item_id and the texts are read. The items are passed in blocks
    of `BLOCK`, with one pass over the documents for each.
    """
    return reduce(DataFrame.unionByName, [_search(docs, block) for block in _blocks(benchmark)])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items with id and text, in blocks of `BLOCK`; one empty block if there are none."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().orderBy("item_id", "text").toLocalIterator()
    block = list(islice(items, BLOCK))
    yield block
    while block := list(islice(items, BLOCK)):
        yield block


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Index(items))

    def found(batch: pa.RecordBatch) -> dict:
        hits = shared.value.search(batch.column("text").to_pylist())
        docs, item, edits, end = zip(*hits) if hits else ((), (), (), ())
        return {"doc_id": batch.column("doc_id").take(pa.array(docs, pa.int64())), "item_id": item, "edits": edits,
                "end_word": end}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL"), found,
                       "doc_id long, item_id long, edits int, end_word int", by="text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` in which no benchmark item is found, with all their
    columns. Each row is judged by its own text, so ids may be null or repeat;
    rows without a text stay."""
    for block in _blocks(benchmark):
        docs = _without(docs, block)
    return docs


def _without(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(Index(items))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                kept = np.ones(batch.num_rows, bool)
                for text, *_ in shared.value.search([t or "" for t in batch.column("text").to_pylist()]):
                    kept[text] = False
                yield batch.filter(pa.array(kept))

    return docs.mapInArrow(clean, docs.schema)
