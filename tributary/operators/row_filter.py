"""Filtering with a caller's Python predicate over whole records.

For callers whose rule cannot be written as a Column expression.  Rows move
to Python in Arrow batches (``mapInArrow``), never one at a time, and rows
that pass keep their exact values.  The library's own filters are Column
predicates, which Catalyst can push into scans; this one it cannot see into.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


def filter_with_python(df: DataFrame, predicate: Callable[[dict[str, Any]], bool]) -> DataFrame:
    """Rows for which ``predicate(record)`` is true; ``record`` maps column
    names to values, missing values as ``None``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(predicate(r)) for r in batch.to_pylist()], pa.bool_()))

    return df.mapInArrow(keep, schema=df.schema)
