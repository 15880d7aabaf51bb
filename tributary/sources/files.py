"""Landing-folder readers: daily CSV files and JSON-lines deliveries.

All readers take folder paths (any Hadoop file system URI) and scan every
file below them in one distributed read.  JSON inputs hold one object per
line: bulk loads, external tables and streams fail on any other line.  Declared schemas are preferred;
schema inference is available for folders whose layout is not declared, at
the cost of an extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from tributary.functions.time import epoch_millis_to_timestamp
from tributary.schemas import EVENT_CSV

SOURCE_FILE = "source_file"


# A line is read as the first list of ``[[<line>], <end>]``.  The list after it shows that
# the parser took the whole line for that first list and did not stop inside it.
_LINE_END = "[null, null, null]"


def one_object(line: Column, kind: DataType) -> Column:
    """An array with the single JSON object of a line, parsed as ``kind``.

    Broken JSON, an array, a plain value, and text or a second object after the
    first all fail the query.
    """
    wrapped = F.concat(F.lit("[["), line, F.lit(f"], {_LINE_END}]"))
    found = F.from_json(wrapped, ArrayType(ArrayType(kind)), {"mode": "FAILFAST"})

    def only(x: Column) -> Column:
        line_list, end = F.get(x, F.lit(0)), F.get(x, F.lit(1))
        alone = (F.size(x) == 2) & (F.size(line_list) == 1) & (F.size(end) == 3)
        value = F.get(line_list, F.lit(0))
        return F.when(alone & value.isNotNull(), value).otherwise(
            F.raise_error(F.lit("a line does not hold exactly one JSON object"))
        )

    return F.transform(F.array(found), only)


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The objects in the ``value`` column of text ``lines``; blank lines are skipped."""
    return lines.where(F.trim("value") != "").select(F.inline(one_object(F.col("value"), schema)))


def scan_csv_directory(
    spark: SparkSession,
    root: str,
    schema: StructType = EVENT_CSV,
    with_source_file: bool = False,
) -> DataFrame:
    """Read every CSV file under ``root`` (nested folders included), skipping
    each file's header, with a declared schema.

    Fields may hold commas, line breaks and doubled quotes, so each file is read
    by one task; empty fields read as NULL; spaces and non-ASCII text are kept.  A value that does not parse as its
    column type fails the read.  ``with_source_file`` adds the file's path.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
    )
    if with_source_file:
        df = df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    return df


def scan_json_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read one JSON object per line from every file under ``paths``.

    Without ``schema`` the schema is inferred from the data (whole numbers
    become bigint, numbers with fractions double); all lines count, so
    a rare column is not missed.
    """
    reader = spark.read.option("multiLine", False).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def load_json_by_name(
    spark: SparkSession, path: str, schema: StructType, epoch_millis: Sequence[str] = ()
) -> DataFrame:
    """Bulk-load JSON lines into ``schema``, matching keys to column names.

    Unknown keys are ignored and absent keys give NULL; a line that is not a
    JSON object fails the load.  Columns named in ``epoch_millis`` hold epoch
    milliseconds and are loaded as ``TIMESTAMP_NTZ`` (epoch plus exactly that
    many milliseconds, no zone applied).
    """
    df = parse_json_lines(spark.read.option("recursiveFileLookup", True).text(path), schema)
    if epoch_millis:
        df = df.select(
            *[epoch_millis_to_timestamp(c).alias(c) if c in epoch_millis else F.col(c) for c in df.columns]
        )
    return df


_SIMPLE_PATH = re.compile(r"^\$(?:\['((?:[^'\\]|\\.)*)'\]|\.([A-Za-z_][A-Za-z0-9_]*))$")


def load_json_by_paths(
    spark: SparkSession, path: str, json_paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Bulk-load JSON lines where column ``i`` of ``schema`` takes the value at
    JSON path ``json_paths[i]``, cast to the column type; a missing value
    gives NULL.  A path list of another length than the schema is an error,
    and so is a line that is not one JSON object; blank lines are skipped.

    When every path names a top-level key, each line is parsed once into
    text fields and cast; other paths fall back to one path extraction per
    column.
    """
    if len(json_paths) != len(schema.fields):
        raise ValueError(
            f"{len(json_paths)} JSON paths for {len(schema.fields)} columns; they must correspond"
        )
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    keys = [_SIMPLE_PATH.match(p) for p in json_paths]
    if all(keys):
        names = [m.group(1) if m.group(1) is not None else m.group(2) for m in keys]
        if len(set(names)) == len(names):
            text_schema = StructType([StructField(n, StringType(), True) for n in names])
            parsed = parse_json_lines(lines, text_schema)
            return parsed.select(
                *[F.col(f"`{n}`").cast(f.dataType).alias(f.name) for n, f in zip(names, schema.fields)]
            )
    any_object = MapType(StringType(), StringType())
    checked = lines.where(F.trim("value") != "").select("value", F.explode(one_object(F.col("value"), any_object)))
    return checked.select(
        *[
            F.get_json_object("value", p).cast(f.dataType).alias(f.name)
            for p, f in zip(json_paths, schema.fields)
        ]
    )


def external_json_table(spark: SparkSession, table: str, path: str, schema: StructType) -> DataFrame:
    """Register the JSON-lines folder at ``path`` as catalog table ``table``
    whose lower-case columns match keys regardless of letter case.

    The folder is registered as a text table ``<table>_lines``; ``table`` is a
    view parsing each line into a map with lower-cased keys and casting the
    declared columns from it.  Absent keys give NULL; blank lines are
    skipped; a malformed line makes any query of the table fail instead of
    returning partial rows.  Files landing after registration are seen
    after ``REFRESH TABLE <table>_lines``.
    """
    raw = f"{table}_lines"
    quoted_path = path.replace("'", "\\'")
    spark.sql(f"DROP VIEW IF EXISTS {table}")
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    spark.sql(f"CREATE TABLE {raw} (value STRING) USING text LOCATION '{quoted_path}'")
    columns = ",\n  ".join(
        f"CAST(m['{f.name.lower()}'] AS {f.dataType.simpleString()}) AS {f.name.lower()}"
        for f in schema.fields
    )
    spark.sql(
        f"""CREATE VIEW {table} AS
SELECT
  {columns}
FROM (
  SELECT explode(transform(
           array(from_json(concat('[[', value, '], {_LINE_END}]'), 'array<array<map<string,string>>>', map('mode', 'FAILFAST'))),
           x -> CASE WHEN size(x) = 2 AND size(get(x, 0)) = 1 AND size(get(x, 1)) = 3 AND get(get(x, 0), 0) IS NOT NULL
                THEN transform_keys(get(get(x, 0), 0), (k, v) -> lower(k))
                ELSE raise_error('a line does not hold exactly one JSON object') END)) AS m
  FROM {raw}
  WHERE trim(value) <> '')"""
    )
    return spark.table(table)


def render_slice_path(template: str, run_date: dt.date) -> str:
    """Fill a path template's ``{year}``, ``{month}``, ``{day}`` and ``{ds}``
    (YYYY-MM-DD) fields from a run date."""
    return template.format(
        year=f"{run_date.year:04d}", month=f"{run_date.month:02d}", day=f"{run_date.day:02d}",
        ds=run_date.isoformat(),
    )


def read_required(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines at ``path`` with ``schema``; a missing path is an error."""
    from pyspark.errors import AnalysisException

    try:
        return load_json_by_name(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"no delivery at {path}") from err
        raise
