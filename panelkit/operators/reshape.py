"""Long-to-wide pivot and the joins that assemble wide tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import col


def pivot_series(
    long: DataFrame,
    key: str,
    series: str,
    value: str,
    columns: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    """Long to wide: one row per non-NULL ``key``, one column per series.

    ``columns`` maps a series name to its output column.  Each cell holds the
    first non-NULL ``value`` of that (key, series) in ``order_by`` order, so
    repeated downloads resolve deterministically; a series never seen for a
    key gives NULL.  Series not in ``columns`` are ignored, but every key still
    gets its row.

    This is one grouped aggregation with conditional ``min_by`` cells.  Spark
    combines each map task's rows per key before the shuffle, so a key that
    fills a third of the input (the all-territories aggregate) costs one row
    per task on the wire, not a hot reducer.
    """
    order = F.struct(*[col(c) for c in order_by])
    present = col(value).isNotNull()
    cells = []
    for name, out in columns.items():
        hit = present & (col(series) == F.lit(name))
        cells.append(F.min_by(F.when(hit, col(value)), F.when(hit, order)).alias(out))
    return long.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(*cells)


def discovered_series(long: DataFrame, series: str) -> list[str]:
    """Distinct non-NULL series names in the data, sorted (a small driver-side list).

    This is the only value that reaches the driver: one name per distinct
    series, which is what a pivot needs to name its output columns.
    """
    rows = long.where(col(series).isNotNull()).select(col(series)).distinct().collect()
    return sorted(r[0] for r in rows)


def left_enrich(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on ``key`` with one key column in the result.

    Every left row is kept; a key repeated on the right multiplies its left
    rows.  Spark chooses the strategy: broadcast when it has measured the
    right side as small, otherwise a sort-merge join whose skewed partitions
    AQE splits at run time.
    """
    return left.join(right, on=key, how="left")


def outer_merge(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join of several tables on ``keys``, keys coalesced.

    Rows with a NULL key never match (SQL semantics).  Each table's non-key
    columns must be distinct across tables.
    """
    keys = list(keys)
    return reduce(lambda a, b: a.join(b, on=keys, how="full"), frames)


def last_before(
    df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` on an earlier row of the same ``keys``.

    ``block`` cuts each key's rows, in the order of ``order``, into consecutive
    parts.  Tasks sort single parts, and what a part hands on is found from one
    row for each, so a key with very many rows is not left to one task.
    """
    part = [*keys, "__block"]
    rows = df.withColumns({"__block": block, "__value": value})
    place = F.struct(*[col(c) for c in order])
    parts = rows.groupBy(*[col(c) for c in part]).agg(
        F.max_by("__value", F.when(F.col("__value").isNotNull(), place)).alias("__last")
    )
    over_parts = Window.partitionBy(*[col(c) for c in keys]).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("__carried", F.last("__last", ignorenulls=True).over(over_parts)).drop("__last")
    within = Window.partitionBy(*[col(c) for c in part]).orderBy(*[col(c) for c in order])
    near = F.last("__value", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("__near", near)
        .join(carried, part)
        .withColumn(name, F.coalesce("__near", "__carried"))
        .select(*[col(c) for c in df.columns], name)
    )
