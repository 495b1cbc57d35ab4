"""Ordering and top-k reports with explicit positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``position``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own k best rows), so only k rows per task reach the final sort; the
    numbering window then runs over those k rows alone.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *[c for c in df.columns])


def rank_by(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row of a small table (an explanation table) in ``order``."""
    numbered = df.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *df.columns)
