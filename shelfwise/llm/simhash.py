"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority vote of its shingle
hashes. Two fingerprints within `radius` bits agree on all but `radius` of
the blocks the 64 bits are cut into, so fingerprints meet in buckets keyed by
each choice of agreeing blocks. A bucket is compared exactly, in tiles, with
exclusive-or and bit counts; tile pairs whose population counts differ by
more than the radius are skipped. A crowded bucket is split by population
count, and each pair of its parts is compared in a task of its own.

Only distinct fingerprints are compared. A bucket reports one link per
fingerprint, to the smallest document of its local group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, sized_broadcast, unused, utf8
from shelfwise.operators.components import bipartite_components
from shelfwise.session import checkpoint_dir

SEED = 42
PIECE = 1 << 16


def simhash(text: bytes | None, words: int = 3) -> int:
    """The 64-bit fingerprint of one text. Words are runs of characters other
    than ASCII white space, A-Z lower-cased; a text shorter than a shingle is
    one shingle, and a text without words has fingerprint 0."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    size = min(words, len(tokens))
    starts = (ends - lengths)[: len(tokens) - size + 1]
    ends = ends[size - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECE):
        hashes = b"".join(xxhash.xxh64_digest(joined[a:b], SEED) for a, b in
                          zip(starts[at:at + PIECE].tolist(), ends[at:at + PIECE].tolist()))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3, *carried: str) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed long, then the long columns `carried`."""
    def hashed(batch: pa.RecordBatch) -> dict:
        found = np.array([simhash(t, words) for t in utf8(batch.column("text"))], np.uint64)
        return {"doc_id": batch.column("doc_id"), "bits": found.view(np.int64), **{c: batch.column(c) for c in carried}}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", *carried), hashed,
                       ", ".join(["doc_id long", "bits long", *[f"{c} long" for c in carried]]))


def local_groups(bits: np.ndarray, radius: int, tile: int = 512) -> np.ndarray:
    """Group numbers of fingerprints connected by steps of at most `radius`
    bits. Each fingerprint is reached once, from a tile of those reached before."""
    counts = np.bitwise_count(bits).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    bits, counts = bits[order], counts[order]
    group = np.full(len(bits), -1)
    for seed in range(len(bits)):
        if group[seed] >= 0:
            continue
        group[seed], waiting = seed, [np.array([seed])]
        while waiting:
            reached = waiting.pop()
            low, high = counts[reached].min() - radius, counts[reached].max() + radius
            first, last = np.searchsorted(counts, [low, high + 1])
            for a in range(first, last, tile):
                open_ = a + np.flatnonzero(group[a:min(a + tile, last)] < 0)
                if not len(open_):
                    continue
                near = np.bitwise_count(bits[reached][:, None] ^ bits[open_][None, :]) <= radius
                new = open_[near.any(axis=0)]
                if len(new):
                    group[new] = seed
                    waiting.extend(new[i:i + tile] for i in range(0, len(new), tile))
    out = np.empty_like(group)
    out[order] = group
    return out


def _block_masks(radius: int, blocks: int) -> list[int]:
    """Masks of every choice of `blocks - radius` out of `blocks` bit blocks, as signed longs."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(heads: DataFrame, radius: int = 3, blocks: int = 5, crowd: int = 16_384) -> DataFrame:
    """(node, hub): each `node` that lies in a group of close fingerprints with
    the group's smallest node, from `heads` (bits, node) of distinct `bits`."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(_block_masks(radius, blocks))])
    keyed = heads.select("bits", "node", F.inline(keys))
    crowded = (keyed.groupBy("choice", "key").agg(F.count("*").alias("members"))
               .filter(F.col("members") > crowd).checkpoint())
    placed = keyed.join(sized_broadcast(crowded), ["choice", "key"], "left")
    # a crowded bucket's part: population count, and a hashed share of it
    parts = F.ceil(F.col("members") / crowd).cast("int")
    own = F.struct(F.bit_count("bits").cast("int").alias("ones"), F.pmod(F.hash("bits"), parts).alias("share"))
    facing = F.flatten(F.transform(
        F.sequence(F.lit(-radius), F.lit(radius)),
        lambda step: F.transform(F.sequence(F.lit(0), parts - 1), lambda share: F.struct(
            (F.col("own.ones") + step).alias("ones"), share.cast("int").alias("share")))))
    pairs = F.transform(facing, lambda other: F.struct(
        F.least(F.col("own"), other).alias("a"), F.greatest(F.col("own"), other).alias("b")))
    whole = F.array(F.lit(None).cast("struct<a:struct<ones:int,share:int>,b:struct<ones:int,share:int>>"))
    placed = placed.withColumn("own", own).withColumn(
        "pair", F.explode(F.when(F.col("members").isNull(), whole).otherwise(pairs)))
    buckets = (placed.groupBy("choice", "key", "pair")
               .agg(F.collect_list(F.struct("bits", "node")).alias("members"))
               .filter(F.size("members") > 1).select("members"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, hubs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            column = batch.column("members")
            ends = column.offsets.to_numpy()
            flat = column.values
            bits = flat.field("bits").to_numpy().view(np.uint64)
            nodes = flat.field("node").to_numpy()
            for a, b in zip(ends, ends[1:]):
                if b - a == 2:
                    if int(bits[a] ^ bits[a + 1]).bit_count() > radius:
                        continue
                    group = np.zeros(2, np.int64)
                else:
                    group = local_groups(bits[a:b], radius)
                low = np.full(b - a, np.iinfo(np.int64).max)
                np.minimum.at(low, group, nodes[a:b])
                size = np.bincount(group, minlength=b - a)
                some = size[group] > 1
                members.append(nodes[a:b][some])
                hubs.append(low[group][some])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(members)), pa.array(np.concatenate(hubs))],
                                             ["node", "hub"])

    return buckets.mapInArrow(linked, "node long, hub long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    Documents are linked if their fingerprints differ in at most `radius`
    bits; `component_id` is the smallest doc_id reachable over links. A null
    or empty text has fingerprint 0 and links like any other. Repeated doc_ids
    keep a row each. A row without doc_id takes its group's id but never lends
    its own. Other columns of `docs` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    heads = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    links = near_links(heads.filter("node IS NOT NULL"), radius)
    groups = bipartite_components(links, "node", "hub")
    named = heads.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of `docs` without near duplicates: exactly one row of each group
    stays, one with the group's smallest doc_id. A row without doc_id stays only
    if no row of its group has one."""
    checkpoint_dir(docs.sparkSession)
    # rows are told apart by id and text, as ids may repeat or be missing
    row = unused(docs, "_row")
    keyed = docs.withColumn(row, F.xxhash64(F.col("doc_id").cast("long"), "text"))
    prints = fingerprints(keyed, words, row).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    heads = prints.groupBy("bits").agg(F.min(first).alias("first")).withColumn("node", F.col("bits")).checkpoint()
    groups = bipartite_components(near_links(heads, radius), "node", "hub")
    kept = (heads.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("group"))
            .agg(F.min("first").alias("first")).select(f"first.{row}").checkpoint())
    left = keyed.join(prints.select(row).join(kept, row, "left_anti"), row, "left_anti")
    repeated = prints.groupBy(row).count().filter("count > 1").join(kept, row, "left_semi").select(row).checkpoint()
    if not repeated.isEmpty():
        once = left.join(repeated, row, "left_anti")
        left = once.unionByName(left.join(repeated, row, "left_semi").dropDuplicates([row]))
    return left.select(docs.columns)
