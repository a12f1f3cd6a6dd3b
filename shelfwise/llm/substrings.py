"""Removal of passages that occur more than once in a corpus.

A passage goes if each window of `length` words in it also starts at another
place. Windows are compared by 64-bit hashes, in a table dealt over the cluster
by hash. Runs of repeated windows make up the passages, so the windows across a
passage's ends decide exactly where it starts and stops.

Few windows reach that table. Each window has an anchor, the short run of
words in it with the smallest hash, and equal windows have equal anchors. So
anchors are counted first, and only windows whose anchor occurs twice are
looked up. A bit array of repeated anchors tells tasks which these are: it has
at most `FILTER_BITS` bits, and if it fills up, more windows are looked up and
the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, slices, utf8
from shelfwise.llm.words import run_hashes, word_hashes
from shelfwise.session import work_dir

FILTER_BITS = 1 << 29


def window_anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every anchor-sized run of words, and for each window the
    place of its anchor: the first of the runs in it with the smallest hash."""
    size = max(1, length // 3)
    runs = run_hashes(hashes, size)
    width = length - size + 1
    if len(runs) < width:
        return runs, np.zeros(0, np.int64)
    # smallest (hash, place) over `width` runs, by doubling
    best, span = np.arange(len(runs)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(runs[right] < runs[left], right, left)
        span += step
    return runs, best


def _anchor_counts(docs: DataFrame, length: int) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 22):
                found = [np.zeros(0, np.uint64)]
                for text in utf8(batch.column("text")):
                    runs, anchors = window_anchors(word_hashes(text.split()), length)
                    found.append(runs[np.unique(anchors)])
                anchors, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "count"])

    return (docs.select("text").dropna().mapInArrow(counted, "anchor long, count long")
            .groupBy("anchor").agg(F.sum("count").alias("count")))


def _bit_filter(anchors: DataFrame) -> np.ndarray:
    """A bit array in which the low bits of every anchor are set."""
    bits = 1 << min(max(16, (anchors.count() * 16).bit_length()), FILTER_BITS.bit_length() - 1)
    place = F.col("anchor").bitwiseAND(F.lit(bits - 1))
    words = (anchors.groupBy(F.shiftrightunsigned(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(bits // 64, np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _windows(docs: DataFrame, length: int, repeated: np.ndarray) -> DataFrame:
    """(window, row, at, sure, copies): the windows to look up. Windows that a
    task itself meets twice are `sure`, and only one row counts their copies."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for whole in batches:
            for batch in slices(whole, "text", 1 << 22):
                hashes, rows, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for row, text in zip(batch.column("row").to_pylist(), utf8(batch.column("text"))):
                    words = word_hashes(text.split())
                    runs, anchors = window_anchors(words, length)
                    if not len(anchors):
                        continue
                    low = runs & np.uint64(len(bits) * 64 - 1)
                    held = (bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1
                    at = np.flatnonzero(held[anchors])
                    hashes.append(run_hashes(words, length)[at])
                    places.append(at)
                    rows.append(np.full(len(at), row))
                hashes = np.concatenate(hashes)
                _, first, which, copies = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                counted = np.zeros(len(hashes), np.int32)
                counted[first] = copies
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.concatenate(rows)),
                     pa.array(np.concatenate(places).astype(np.int32)), pa.array(copies[which] > 1), pa.array(counted)],
                    ["window", "row", "at", "sure", "copies"])

    return docs.select(_row_key().alias("row"), "text").filter("text IS NOT NULL").mapInArrow(
        found, "window long, row long, at int, sure boolean, copies int")


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of `docs`: the text
    without each word that lies in a run of `length` words found at another
    place, in the same document or any other. Every copy goes, the first too.

    Words are runs of characters other than ASCII white space; the words left
    are joined by single spaces. A null or empty text has no words and gives an
    empty text. Repeated rows are copies of each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    store = work_dir(spark, "windows")
    _anchor_counts(docs, length).filter("count > 1").select("anchor").write.parquet(f"{store}/anchors")
    repeated = _bit_filter(spark.read.parquet(f"{store}/anchors"))
    _windows(docs, length, repeated).write.parquet(f"{store}/windows")
    windows = spark.read.parquet(f"{store}/windows")
    again = (windows.filter("copies > 0").groupBy("window").agg(F.sum("copies").alias("copies"))
             .filter("copies > 1").select("window"))
    found = (windows.filter("sure").select("row", "at")
             .unionByName(windows.filter("NOT sure").join(again, "window", "left_semi").select("row", "at")))
    spans = found.groupBy("row").agg(F.collect_set("at").alias("starts"))

    def cut(batch: pa.RecordBatch) -> dict:
        texts, counts, removed = [], [], []
        for text, starts in zip(utf8(batch.column("text")), batch.column("starts")):
            words = (text or b"").split()
            counts.append(len(words))
            if starts.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                edges[at] += 1
                edges[at + length] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                words = [w for w, k in zip(words, keep.tolist()) if k]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        return {"doc_id": batch.column("doc_id"), "n_words": counts, "n_removed": removed, "text": texts}

    joined = docs.withColumn("row", _row_key()).join(spans, "row", "left").select(
        F.col("doc_id").cast("long"), "text", "starts")
    return map_batches(joined, cut, "doc_id long, n_words long, n_removed long, text string", by="text")
