"""Reading the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps the scan columnar: later projections and filters are pruned
    and pushed into the reader by Catalyst.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
