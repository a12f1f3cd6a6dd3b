"""Relational sources and id-sliced parallel reads.

``jdbc_tables`` reads the fact tables through Spark's JDBC source in slices of
their ids, each a task of its own, instead of one task per table.
``read_in_id_slices`` does the same for a Parquet table: each slice is a
range filter that Parquet row-group statistics turn into skipped I/O.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise import schemas
from shelfwise.sources.tables import Tables


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              slices: list[str] | None = None) -> DataFrame:
    """Read a table over JDBC, in one task for each of the SQL conditions ``slices`` if given."""
    return spark.read.jdbc(url, table, predicates=slices, properties=properties or {})


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a table over JDBC (schema and rows)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def slice_conditions(id_col: str, starts: list[int]) -> list[str]:
    """SQL conditions that split a table at the ids ``starts``. Each row meets
    exactly one; the first also takes rows without an id."""
    starts = sorted(set(starts))
    if not starts:
        return ["1 = 1"]
    inner = [f"{id_col} >= {start} AND {id_col} < {stop}" for start, stop in zip(starts, starts[1:])]
    return [f"{id_col} < {starts[0]} OR {id_col} IS NULL", *inner, f"{id_col} >= {starts[-1]}"]


def read_in_id_slices(spark: SparkSession, path: str, schema: StructType, id_col: str,
                      slices: int = 8) -> DataFrame:
    """Every stored row of a Parquet table, read as ``slices`` id ranges. They
    start at quantiles of the ids, so they hold about as many rows each however
    unevenly the ids are spread."""
    table = spark.read.schema(schema).parquet(path)
    shares = [i / slices for i in range(1, slices)]
    starts = table.agg(F.percentile_approx(id_col, shares)).first()[0] if shares else None
    parts = [spark.read.schema(schema).parquet(path).filter(condition)
             for condition in slice_conditions(id_col, starts or [])]
    return reduce(DataFrame.unionAll, parts)


def custom_schema(schema: StructType) -> str:
    """Spark's JDBC ``customSchema`` text for a declared schema, so columns
    come back with the declared types whatever the database reports."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def jdbc_slices(spark: SparkSession, url: str, table: str, id_col: str, slices: int,
                properties: dict[str, str] | None = None) -> list[str]:
    """Conditions that split a table into ``slices`` id ranges of equally many
    rows, from one query that runs in the database."""
    query = (f"(SELECT MIN({id_col}) AS start_id FROM (SELECT {id_col}, NTILE({slices}) OVER (ORDER BY {id_col}) AS slice "
             f"FROM {table} WHERE {id_col} IS NOT NULL) numbered WHERE slice > 1 GROUP BY slice) starts")
    return slice_conditions(id_col, [int(row[0]) for row in jdbc_scan(spark, url, query, properties).collect()])


def jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                num_partitions: int = 8, names=None) -> Tables:
    """The retail tables read over JDBC, with declared types; the fact tables
    are read in ``num_partitions`` id-range slices instead of one task."""
    props = dict(properties or {})
    frames = {}
    for name in names or tuple(schemas.TABLES):
        schema = schemas.TABLES[name]
        options = {**props, "customSchema": custom_schema(schema)}
        id_col = schemas.FACT_IDS.get(name)
        if id_col:
            df = jdbc_scan(spark, url, name, options, jdbc_slices(spark, url, name, id_col, num_partitions, props))
        else:
            df = jdbc_scan(spark, url, name, options)
        frames[name] = df.select(*schema.fieldNames())
    return Tables(spark, url, frames)
