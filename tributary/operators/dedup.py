"""Deduplication: repeated log deliveries and latest-row-per-key selection.

Selection of one row per key is written as a ``min_by`` aggregate over a
sort key rather than a ``row_number`` window: the aggregate is computed
partially on the map side, so a key holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tributary.schemas import EVENT_COLUMNS


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event over the eighteen log columns (NULL equal to
    NULL, src_file ignored), with its first delivery file and copy count."""
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min("src_file").alias("first_file"), F.count(F.lit(1)).alias("copies")
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """The distinct events of the log (its eighteen columns, src_file dropped)."""
    return events.select(*EVENT_COLUMNS).distinct()


def _rank_component(df: DataFrame, name: str, direction: str) -> Column:
    """Ascending sort component for ``name`` with NULL ranking below every value."""
    c = F.col(name)
    if direction == "asc":
        return F.struct(c.isNotNull(), c)
    if direction == "desc":
        if not isinstance(df.schema[name].dataType, NumericType):
            raise TypeError(f"descending order on non-numeric column {name!r} needs all-descending order")
        return F.struct(c.isNull(), -c)
    raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")


def pick_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first row in ``order`` ((column, 'asc'|'desc')
    pairs, NULL ranking below every value).  The chosen row's ``values``
    (default: all other columns) are taken together, NULLs included.  Rows
    tied on ``order`` are decided by their values, deterministically.

    When every component is descending the choice is a ``max_by`` over the
    order columns themselves, which also orders text; mixed orders negate the
    numeric descending components and use ``min_by``.
    """
    values = [c for c in (values or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in values])
    # The row's own values close the sort key, so ties are broken the same way
    # however the rows are partitioned and whenever a task is retried.
    if all(d == "desc" for _, d in order):
        rank = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c, _ in order], payload)
        picked = F.max_by(payload, rank)
    else:
        rank = F.struct(*[_rank_component(df, c, d) for c, d in order], payload)
        picked = F.min_by(payload, rank)
    return df.groupBy(*keys).agg(picked.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in values]
    )


DEDUP_LISTEN_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent, userId,
       min(src_file) AS first_file, count(*) AS copies
FROM listen_events
GROUP BY ALL
"""
