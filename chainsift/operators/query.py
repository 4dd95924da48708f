"""Read-side operators over generated tables: filter, sort, page, count,
time-bucket and group.

Filters are plain column predicates, so Catalyst pushes them into the
Parquet scan.  A page is ``orderBy(...).offset(o).limit(n)``, which plans as a
bounded top-k (``TakeOrderedAndProject``) instead of a full sort.  Ordering
follows the indexer's conventions: descending puts nulls first, ascending
puts them last, and a unique tie-break makes every page deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PAGE = 1000
DEFAULT_PAGE = 50
INTERVALS = ("hour", "day", "week", "month")


class UnknownColumn(ValueError):
    """A filter, sort or group names a column the table does not have."""


@dataclass(frozen=True)
class Range:
    """Inclusive bounds; a bound that is None or blank adds no condition."""

    low: Any = None
    high: Any = None


IS_NULL = object()


def _blank(v: Any) -> bool:
    return v is None or (isinstance(v, str) and v.strip() == "")


def check_columns(df: DataFrame, names: list, label: str = "column") -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise UnknownColumn(f"unknown {label}: {', '.join(missing)}")


def filter_predicate(df: DataFrame, filters: dict) -> Column | None:
    """AND of all filters: ``{col: value}`` equality, ``{col: IS_NULL}``,
    ``{col: Range(low, high)}``.  Literals are cast to the column's type."""
    check_columns(df, list(filters), "filter column")
    preds = []
    for name, value in filters.items():
        col = F.col(name)
        dtype = df.schema[name].dataType
        if value is IS_NULL:
            preds.append(col.isNull())
        elif isinstance(value, Range):
            if not _blank(value.low):
                preds.append(col >= F.lit(value.low).cast(dtype))
            if not _blank(value.high):
                preds.append(col <= F.lit(value.high).cast(dtype))
        elif isinstance(value, Column):
            preds.append(col == value)
        else:
            preds.append(col == F.lit(value).cast(dtype))
    if not preds:
        return None
    return reduce(lambda a, b: a & b, preds)


def apply_filters(df: DataFrame, filters: dict | None) -> DataFrame:
    pred = filter_predicate(df, filters or {})
    return df if pred is None else df.where(pred)


def order_cols(df: DataFrame, keys: list) -> list:
    """``[(column, 'asc'|'desc'), ...]`` to sort expressions (desc nulls
    first, asc nulls last)."""
    check_columns(df, [k for k, _ in keys], "sort column")
    out = []
    for name, direction in keys:
        c = F.col(name)
        out.append(c.asc_nulls_last() if direction == "asc" else c.desc_nulls_first())
    return out


def page(df: DataFrame, keys: list, limit: int = DEFAULT_PAGE, offset: int = 0, rank: str | None = "rank") -> DataFrame:
    """One page of ``df`` ordered by ``keys``; limit is capped at 1000.

    ``rank`` (1-based position in the page) is numbered over at most 1000
    rows, the page itself."""
    limit = max(0, min(int(limit), MAX_PAGE))
    offset = max(0, int(offset))
    ordering = order_cols(df, keys)
    top = df.orderBy(*ordering).offset(offset).limit(limit) if offset else df.orderBy(*ordering).limit(limit)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def count_rows(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Total of rows matching the filters (limit and offset do not apply)."""
    return apply_filters(df, filters).agg(F.count(F.lit(1)).alias("total"))


def time_window(df: DataFrame, low: Any = None, high: Any = None, col: str = "block_time") -> DataFrame:
    """Inclusive time bounds; with a bound set, null times drop out."""
    return apply_filters(df, {col: Range(low, high)})


def bucket_counts(df: DataFrame, interval: str, col: str = "block_time") -> DataFrame:
    """Row count per ``date_trunc(interval)`` period (UTC; weeks start on
    Monday), null times as their own bucket, periods ascending, null last."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {', '.join(INTERVALS)}")
    check_columns(df, [col])
    period = F.date_trunc(interval, F.col(col)).cast("timestamp")
    return df.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("period").asc_nulls_last()
    )


def group_counts(df: DataFrame, column: str) -> DataFrame:
    """Row count per value of ``column`` (null is a group), largest first,
    ties by value ascending."""
    check_columns(df, [column], "group column")
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col(column).asc_nulls_last()
    )


def aggregate(df: DataFrame, interval: str | None = None, group_by: str | None = None,
              low: Any = None, high: Any = None, col: str = "block_time") -> DataFrame:
    """The indexer's aggregate endpoint: time window first, then buckets when
    an interval is given (it wins over ``group_by``), else group counts, else
    one total."""
    rows = time_window(df, low, high, col)
    if interval:
        return bucket_counts(rows, interval, col)
    if group_by:
        return group_counts(rows, group_by)
    return rows.agg(F.count(F.lit(1)).alias("count"))
