"""Catalog tables of a warehouse run: reset, append and truncate-insert loads.

Tables are Parquet tables at explicit locations under the run's work folder,
registered in a per-run database.  Loads bind columns by position, as an
``INSERT INTO table SELECT ...`` without a column list does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.functions.conform import conform_to_schema

LOAD_MODES = ("append", "truncate-data")


def reset_tables(
    spark: SparkSession, database: str, location: str, tables: Mapping[str, StructType]
) -> list[str]:
    """Create ``database`` if absent (its folder under ``location``), then drop
    and recreate each table empty with its declared columns at
    ``<location>/<name>``; returns the qualified names.  Existing files of a
    dropped table are replaced on recreation."""
    create_database(spark, database, location)
    names = []
    for name, schema in tables.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.createDataFrame([], schema).write.mode("overwrite").format("parquet").option(
            "path", f"{location.rstrip('/')}/{name}"
        ).saveAsTable(qualified)
        names.append(qualified)
    return names


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create catalog database ``database`` if absent, keeping its folder under
    ``location`` rather than the session's default warehouse folder."""
    quoted = f"{location.rstrip('/')}/_database".replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{quoted}'")


def drop_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Drop catalog tables (teardown)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def require_not_null(rows: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """The rows unchanged; a NULL in one of ``columns`` fails whatever writes them."""
    for name in columns:
        broken = F.raise_error(F.lit(f"NOT NULL violated in {table}.{name}"))
        rows = rows.withColumn(name, F.coalesce(F.col(name), broken.cast(rows.schema[name].dataType)))
    return rows


def load_table(df: DataFrame, table: str, mode: str = "append", not_null: Sequence[str] = ()) -> None:
    """Load ``df`` into ``table`` binding columns by position and converting
    values to the table's types.

    ``append`` adds rows; ``truncate-data`` replaces all rows; any other mode
    is refused before the table is touched.  A NULL in a ``not_null`` column of
    the table fails an append, which then adds no row; other loads refuse the option.
    """
    if not_null and mode != "append":
        raise ValueError("not_null needs mode 'append': a failed replacement would leave the table empty")
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    spark = df.sparkSession
    target = spark.table(table).schema
    rows = require_not_null(conform_to_schema(df, target), not_null, table)
    rows.write.insertInto(table, overwrite=(mode == "truncate-data"))


def table_row_counts(spark: SparkSession, tables: Mapping[str, str | DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table or DataFrame, computed as
    one job: a count per table combined with unionByName."""
    parts = []
    for name, table in tables.items():
        df = spark.table(table) if isinstance(table, str) else table
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
