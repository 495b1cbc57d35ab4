"""Quantile cuts and the low / medium / high bands they define."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import col
from panelkit.vocabulary import BAND_NAMES, BAND_PROBABILITIES


def _values(df: DataFrame, column: str) -> DataFrame:
    v = col(column).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def approximate_cuts(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float] = BAND_PROBABILITIES,
    relative_error: float = 0.01,
) -> DataFrame:
    """Approximate quantiles as rows ``(p, threshold)``; rank error at most ``relative_error * n``.

    One pass with a mergeable sketch per task; nothing but the sketch is shuffled.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    cuts = _values(df, column).agg(
        F.percentile_approx("v", list(probabilities), accuracy).alias("t")
    )
    return cuts.select(
        F.posexplode("t").alias("i", "threshold")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("threshold").cast("double").alias("threshold"),
    )


def exact_cut(df: DataFrame, column: str, p: float, accuracy: int = 10000) -> Column:
    """The exact ``p`` quantile as a scalar: the smallest value v with at least
    ``p`` of the rows at or below it.

    Exact selection without sorting everything in one task: a sketch brackets
    the answer between two values whose ranks straddle ``p * n``; only the
    distinct values inside that bracket (about ``4 n / accuracy`` rows at
    most) are ranked exactly, offset by the count of rows below the bracket.
    """
    values = _values(df, column)
    margin = 2.0 / accuracy
    lo_p, hi_p = max(0.0, p - margin), min(1.0, p + margin)
    sketch = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [lo_p, hi_p], accuracy).alias("b"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
    )
    n = sketch.select("n").scalar()
    lo = sketch.select(F.when(F.lit(lo_p) <= 0, F.col("vmin")).otherwise(F.col("b")[0])).scalar()
    hi = sketch.select(F.when(F.lit(hi_p) >= 1, F.col("vmax")).otherwise(F.col("b")[1])).scalar()
    below = values.where(F.col("v") < lo).agg(F.count(F.lit(1))).scalar()
    bracket = (
        values.where((F.col("v") >= lo) & (F.col("v") <= hi))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    running = bracket.withColumn(
        "at_or_below",
        below + F.sum("c").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)),
    )
    need = F.lit(p) * n - F.lit(1e-9)
    return running.where(F.col("at_or_below") >= need).agg(F.min("v")).scalar()


def exact_cuts(
    df: DataFrame, column: str, probabilities: Sequence[float] = BAND_PROBABILITIES
) -> DataFrame:
    """Exact quantiles as rows ``(p, threshold)``."""
    spark = df.sparkSession
    rows = [
        spark.range(1).select(
            F.lit(float(p)).alias("p"), exact_cut(df, column, p).cast("double").alias("threshold")
        )
        for p in probabilities
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def band(value: Column, cuts: Sequence[Column], names: Sequence[str] = BAND_NAMES) -> Column:
    """Band of ``value``: names[i] below cuts[i], the last name otherwise.

    A value equal to a cut goes up; a NULL value gives a NULL band.  Unlike
    ``Bucketizer`` this accepts tied cuts.
    """
    out = F.lit(names[-1])
    for cut, name in reversed(list(zip(cuts, names[:-1]))):
        out = F.when(value < cut, F.lit(name)).otherwise(out)
    return F.when(value.isNotNull() & ~F.isnan(value), out)


def with_bands(
    df: DataFrame,
    column: str,
    output: str,
    probabilities: Sequence[float] = BAND_PROBABILITIES,
    names: Sequence[str] = BAND_NAMES,
    exact: bool = True,
) -> DataFrame:
    """Add ``output``: the band of ``column`` by its quantile cuts over all rows of ``df``."""
    if exact:
        cuts = [exact_cut(df, column, p) for p in probabilities]
    else:
        accuracy = 100
        sketch = _values(df, column).agg(
            F.percentile_approx("v", list(probabilities), accuracy).alias("t")
        )
        cuts = [sketch.select(F.col("t")[i]).scalar() for i in range(len(probabilities))]
    return df.withColumn(output, band(col(column).cast("double"), cuts, names))
