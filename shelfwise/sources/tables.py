"""Typed access to the retail base tables stored as Parquet.

``Tables(spark, root)`` reads ``{root}/{name}.parquet``, or the table that a
load wrote at ``{root}/{name}``, with the declared schema of each table. Reads are lazy: a job only scans the columns and row
groups its plan needs, so projections and filters reach the Parquet reader.

The fact tables may hold exact copies of a row (a load that landed twice).
``readings()`` and ``sales()`` give one row per id; jobs whose result is
insensitive to copies (a maximum, a latest row, a distinct count) read the
raw table instead and save the de-duplicating shuffle. Fact tables written by
this library's loads hold each id once already: ``unique_ids=True`` says so
and skips that shuffle everywhere.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators.dedup import one_per_id


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one retail table with its declared schema. The loads write theirs
    without the ``.parquet`` ending and with a column for the load day."""
    reader, path = spark.read.schema(schemas.TABLES[name]), f"{root.rstrip('/')}/{name}"
    try:
        return reader.parquet(f"{path}.parquet")
    except AnalysisException:
        return reader.parquet(path).select(*schemas.TABLES[name].fieldNames())


class Tables:
    """The retail tables under one folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 unique_facts: dict[str, DataFrame] | None = None, unique_ids: bool = False):
        self.spark = spark
        self.root = root
        self.unique_ids = unique_ids
        self._given: dict[str, DataFrame] = dict(overrides or {})
        self._frames: dict[str, DataFrame] = dict(self._given)
        self._unique: dict[str, DataFrame] = dict(unique_facts or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)

    def reread(self) -> "Tables":
        """The same bundle with its files listed anew, so rows stored since are seen."""
        return Tables(self.spark, self.root, self._given, self._unique, self.unique_ids)

    def _unique_rows(self, name: str, columns: tuple[str, ...], where: Column | None) -> DataFrame:
        id_col = schemas.FACT_IDS[name]
        if name in self._unique:
            frame = self._unique[name]
            frame = frame.filter(where) if where is not None else frame
            return frame.select(id_col, *[c for c in columns if c != id_col]) if columns else frame
        raw = self.table(name)
        if where is not None:
            # copies are equal in every column, so filtering before collapsing
            # them is the same; it lets the filter reach the Parquet scan
            raw = raw.filter(where)
        if self.unique_ids:
            return raw.select(id_col, *[c for c in columns if c != id_col]) if columns else raw
        return one_per_id(raw, id_col, columns)

    def readings(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Stock readings, one row per inventory_id (copies collapsed),
        optionally only those matching ``where``."""
        return self._unique_rows("inventory", columns, where)

    def sales(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Sales, one row per sale_id (copies collapsed), optionally only
        those matching ``where``."""
        return self._unique_rows("product_sales", columns, where)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle with some tables replaced, e.g. by a snapshot."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self._unique, self.unique_ids)

    def with_unique_facts(self, **frames: DataFrame) -> "Tables":
        """A copy whose ``readings()``/``sales()`` come from frames already
        holding one row per id (``inventory=...``, ``product_sales=...``), so
        several jobs share one de-duplicating shuffle."""
        unique = dict(self._unique)
        unique.update(frames)
        return Tables(self.spark, self.root, self._frames, unique, self.unique_ids)
