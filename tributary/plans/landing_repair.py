"""Repair of badly formatted landing files of JSON objects.

Deliveries may hold several objects on a line with nothing between them, and
objects cut off by a broken transfer.  Complete objects go to a cleaned table
and lines with anything else, whole, to a quarantine.
The landing files are only read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tributary.sinks.tables import create_database, table_row_counts
from tributary.sinks.versions import new_version

#: Objects may hold objects to this depth; deeper ones are set aside.
NESTING = 4


def object_pattern(depth: int = NESTING) -> str:
    """A regular expression for one whole JSON object.

    Text in quotes counts as one unit, so braces and escaped quotes in it end
    nothing.  No part gives back what it took: time stays in proportion to
    the line, however it ends.
    """
    text = r'"(?:[^"\\]++|\\.)*+"'
    inner = rf'\{{(?:[^{{}}"]++|{text})*+\}}'
    for _ in range(depth):
        inner = rf'\{{(?:[^{{}}"]++|{text}|{inner})*+\}}'
    return inner


def split_landing_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The records of the text column ``value``, and the lines that hold more than records.

    One row per complete object, its fields in ``schema``'s columns, and one row
    per broken line, its text in ``broken_line``.  Objects are taken from the
    start of a line as long as one follows the other.  An object whose values
    don't fit the schema breaks its line, and the line's other objects still count.
    Blank lines are skipped.
    """
    leading = r"\G\s*(" + object_pattern() + ")"
    parsed_schema = StructType([*schema.fields, StructField("_unfit", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unfit"}
    parts = lines.where(F.trim("value") != "").select(
        "value",
        F.transform(
            F.regexp_extract_all("value", F.lit(leading), F.lit(1)), lambda x: F.from_json(x, parsed_schema, options)
        ).alias("found"),
        F.regexp_replace("value", leading, "").alias("rest"),
    )
    broken = (F.trim(F.regexp_replace("rest", r"\s+", " ")) != "") | F.exists("found", lambda x: x["_unfit"].isNotNull())
    fit = F.filter("found", lambda x: x["_unfit"].isNull())
    line = F.when(broken, F.array(F.struct(F.lit(None).cast(parsed_schema).alias("record"), F.col("value").alias("line"))))
    records = F.transform(fit, lambda x: F.struct(x.alias("record"), F.lit(None).cast("string").alias("line")))
    rows = parts.select(F.explode(F.concat(records, F.coalesce(line, F.array().cast(line_type(parsed_schema))))).alias("row"))
    return rows.select(*[F.col(f"row.record.`{f.name}`").alias(f.name) for f in schema.fields], F.col("row.line").alias("broken_line"))


def line_type(record: StructType) -> str:
    return f"array<struct<record: {record.simpleString()}, line: string>>"


def clean_landing(
    spark: SparkSession, landing: Mapping[str, tuple[str, StructType]], database: str, location: str
) -> DataFrame:
    """Clean each landing folder, given as name -> (path, schema of its records).

    Creates the tables ``<name>_cleaned_landing`` and ``<name>_quarantine``
    (one column, ``broken_line``) in ``database``, replacing those of an earlier
    run.  Each folder is read once: records and broken lines are
    written together, into a partition each.  Returns (table_name, cleaned_rows,
    quarantined_lines).
    """
    create_database(spark, database, location)
    counts = []
    for name, (path, schema) in landing.items():
        lines = spark.read.option("recursiveFileLookup", True).text(path)
        version = new_version(f"{location.rstrip('/')}/{name}")
        rows = split_landing_lines(lines, schema).withColumn("is_broken", F.col("broken_line").isNotNull())
        rows.write.partitionBy("is_broken").parquet(version)
        tables = {
            f"{name}_cleaned_landing": (schema, "false"),
            f"{name}_quarantine": (StructType([StructField("broken_line", StringType())]), "true"),
        }
        for table, (columns, broken) in tables.items():
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
            spark.catalog.createTable(f"`{database}`.`{table}`", f"{version}/is_broken={broken}", "parquet", columns)
        cleaned, quarantine = (
            table_row_counts(spark, {table: f"`{database}`.`{table}`"}) for table in tables
        )
        counts.append(cleaned.withColumnRenamed("row_count", "cleaned_rows").select(
            "*", F.lit(quarantine.first().row_count).alias("quarantined_lines")
        ))
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report
