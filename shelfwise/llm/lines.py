"""Boilerplate lines by how common they are on their own site.

A line is boilerplate on a host if more than `max_share` of the host's pages
hold it, and at least `min_pages` do: a line on a single page repeats nothing. Exact copies of a page count once, so a
page is not boilerplate for being mirrored. Counts are summed before they are
shuffled, and each host's boilerplate is a short list: a page of n lines can
add at most n / `max_share` lines to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import BROADCAST_ROWS, unused

MAX_SHARE = 0.05
MIN_PAGES = 2


def boilerplate(pages: DataFrame, host: str, text: str, max_share: float = MAX_SHARE,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, line): hashes of the boilerplate lines of every host. Blank lines are never boilerplate."""
    rows = pages.select(F.col(host).alias("host"), F.xxhash64(text).alias("page"),
                        F.col(text).alias("body")).dropna()
    totals = rows.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    lines = (rows.select("host", "page", F.explode(F.split("body", "\n")).alias("line"))
             .filter(F.trim("line") != "").select("host", "page", F.xxhash64("line").alias("line")).distinct()
             .groupBy("host", "line").agg(F.count("*").alias("held")).filter(F.col("held") >= min_pages))
    return lines.join(totals, "host").filter(F.col("held") > F.col("pages") * max_share).select("host", "line")


def drop_boilerplate(pages: DataFrame, host: str, text: str, max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """`pages` with boilerplate lines removed from `text`, and the counts
    `n_lines` and `n_dropped` after its columns.

    Every row stays, if need be with an empty text. A null text stays null
    (0 lines); a page without host keeps all lines. Columns of `pages` named
    like the two counts are replaced.
    """
    found = boilerplate(pages, host, text, max_share, min_pages).checkpoint()
    site, drop, rest = (unused(pages, name) for name in ("_site", "_drop", "_rest"))
    lists = found.groupBy(F.col("host").alias(site)).agg(F.collect_list("line").alias(drop))
    if found.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        lists = F.broadcast(lists)
    joined = pages.join(lists, F.col(host) == F.col(site), "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(drop, F.xxhash64(line)))
    kept = F.when(F.col(drop).isNull(), lines).otherwise(kept)
    columns = [c for c in pages.columns if c not in ("n_lines", "n_dropped")]
    return joined.withColumn(rest, kept).select(
        *[F.array_join(rest, "\n").alias(c) if c == text else F.col(c) for c in columns],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(lines) - F.size(rest), F.lit(0)).cast("long").alias("n_dropped"))
