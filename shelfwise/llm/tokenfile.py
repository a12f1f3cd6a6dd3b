"""Token-id files in Simple-8b, a word-aligned integer code.

Every 64-bit word starts with a 4-bit selector that says how many ids share
its other 60 bits, from sixty of one bit to one of sixty. Selector 0 is the
escape: the next word holds one larger value as it is. Ids lie in blocks of
whole documents. A block is one row of a Parquet table, so it can be written
and read on any store Spark reaches, and a task that is lost is run again:

    part, block       position: blocks in this order hold ascending doc_ids
    first             ids in earlier blocks of the same part
    doc_ids, lengths  the block's documents and their numbers of ids
    words             the packed 64-bit words, little-endian
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bpe import Encoder, PerTask, read_spec
from shelfwise.llm.common import map_batches, slices

#: Ids per word of each selector; the width of an id is 60 divided by it.
PER_WORD = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 0


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers as Simple-8b words, as many to a word as fit."""
    values = np.ascontiguousarray(values, np.uint64)
    count = len(values)
    if not count:
        return b""
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    room = np.zeros(len(padded), np.uint8)  # how many ids as wide as this one share a word
    for per in PER_WORD[:0:-1].tolist():
        room[padded >> np.uint64(60 // per) == 0] = per
    best = np.full(count, ESCAPE, np.uint8)
    for selector in range(len(PER_WORD) - 1, 0, -1):
        per, span = int(PER_WORD[selector]), 1
        fits = room >= per
        while span < per:  # whether all of the next `span` ids leave that room
            step = min(span, per - span)
            fits = fits[:-step] & fits[step:]
            span += step
        if not fits[:count].any() and per > 1:
            break  # more and narrower ids fit nowhere either
        np.putmask(best, fits[:count], selector)
    steps = np.maximum(PER_WORD, 1)[best].tolist()
    at, starts = 0, []
    while at < count:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = best[starts].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen != ESCAPE]).tolist():
        rows = np.flatnonzero(chosen == selector)
        per = int(PER_WORD[selector])
        for i in range(per):
            words[rows] |= padded[starts[rows] + i] << np.uint64(i * (60 // per))
    escaped = np.flatnonzero(chosen == ESCAPE)
    return np.insert(words, escaped + 1, values[starts[escaped]]).astype("<u8").tobytes()


def unpack(data: bytes, count: int) -> np.ndarray:
    """The `count` integers that `pack` stored."""
    words = np.frombuffer(data, "<u8")
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selectors == ESCAPE).any():
        at = 0
        for place in np.flatnonzero(selectors == ESCAPE).tolist():
            if place >= at:  # a raw word can look like an escape itself
                raw[place + 1] = True
                at = place + 2
    held = np.where(raw, 1, PER_WORD[np.minimum(selectors, len(PER_WORD) - 1)])
    begin = np.cumsum(held) - held
    out = np.zeros(int(held.sum()), np.uint64)
    out[begin[raw]] = words[raw]
    for selector in range(1, len(PER_WORD)):
        rows = np.flatnonzero((selectors == selector) & ~raw)
        per = int(PER_WORD[selector])
        if len(rows):
            mask = np.uint64((1 << 60 // per) - 1)
            for i in range(per):
                out[begin[rows] + i] = (words[rows] >> np.uint64(i * (60 // per))) & mask
    return out[:count]


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_bytes: int = 1 << 19) -> None:
    """Encode every whole text of `docs`, add `end_id` to each document, and
    write the ids under `path` in ascending doc_id order. A null text gives
    `end_id` alone. Rows without doc_id come first; rows that share one keep a
    place each. Other columns are ignored."""
    encoder = PerTask(docs, Encoder, read_spec(tokenizer_file))
    end = np.array([end_id], np.uint32).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = first = 0
        for whole in batches:
            for several in slices(whole, "text", 4 * block_bytes):  # words common to them are looked up once
                encoded = iter(encoder.get().encode_plain([t or "" for t in several.column("text").to_pylist()]))
                for batch in slices(several, "text", block_bytes):
                    rows = [next(encoded) + end for _ in range(batch.num_rows)]
                    ids = np.frombuffer(b"".join(rows), np.uint32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column("part")[0].as_py()], pa.int32()), pa.array([block], pa.int64()),
                        pa.array([first], pa.int64()),
                        pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([[len(r) // 4 for r in rows]], pa.list_(pa.int64())), pa.array([pack(ids)], pa.binary()),
                    ], ["part", "block", "first", "doc_ids", "lengths", "words"])
                    block, first = block + 1, first + len(ids)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(blocks, "part int, block long, first long, doc_ids array<long>, lengths array<long>, "
                               "words binary").write.mode("error").parquet(path)


def read(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) from the rows of a token file: each document's ids
    and the number of ids of all documents before it."""
    # one row per part of the file, so this window holds no more rows than the file has parts
    parts = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("held"))
    base = parts.select("part", F.expr("sum(held) OVER (ORDER BY part) - held").alias("base"))

    def documents(batch: pa.RecordBatch) -> dict:
        doc_ids, starts, rows = [], [], []
        for first, base_, ids, lengths, words in zip(*(batch.column(c).to_pylist() for c in
                                                       ("first", "base", "doc_ids", "lengths", "words"))):
            ends = np.cumsum(lengths)
            values = unpack(words, int(ends[-1])).astype(np.int32)
            doc_ids += ids
            starts += (base_ + first + ends - lengths).tolist()
            rows.append(values)
        ends = np.concatenate([[0], np.cumsum(np.concatenate([np.asarray(x) for x in batch.column("lengths").to_pylist()]))])
        return {"doc_id": doc_ids, "start": starts,
                "ids": pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(rows))}

    return map_batches(files.join(F.broadcast(base), "part"), documents, "doc_id long, start long, ids array<int>",
                       by="words")


def ids_crc32(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read from a token
    file; the checksum is over the ids as little-endian unsigned 32-bit integers."""
    def summed(batch: pa.RecordBatch) -> dict:
        rows = [row.values.to_numpy() for row in batch.column("ids")]
        return {"doc_id": batch.column("doc_id"), "start": batch.column("start"), "n_tokens": [len(r) for r in rows],
                "ids_crc32": [zlib.crc32(r.astype("<u4").tobytes()) for r in rows]}

    return map_batches(documents, summed, "doc_id long, start long, n_tokens long, ids_crc32 long")
