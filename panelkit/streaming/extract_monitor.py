"""Profile indicator extracts continuously as their files arrive.

One streaming aggregation counts the stored rows of each extract, repeats
included, and marks which of its lines were seen (rows equal in extract_id and
line_no are copies of one file line).  Its state holds a row for each 64 lines
of an extract, with one bit for each line, not a row for each line.

The state lives in Spark's state store and the stream resumes from its
checkpoint.  A whole extract delivered twice shows up in ``rows`` and
``repeated_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.quality import TEXT_COLUMNS
from panelkit.sources import tables as src
from panelkit.streaming.panel_stream import stream_dir, stream_source
from panelkit.vocabulary import ALL_TERRITORIES, MISSING_VALUE_TEXTS


def line_blocks(rows: DataFrame, hot_name: str = ALL_TERRITORIES) -> DataFrame:
    """Per extract and block of 64 lines: row counts, first download time and the lines seen."""
    blank = F.lit(True)
    for c in TEXT_COLUMNS:
        blank = blank & F.col(c).isNull()
    has_series = F.col("series_name").isNotNull()
    value_missing = F.col("yr2023").isNull() | F.col("yr2023").isin(MISSING_VALUE_TEXTS)
    line = F.col("line_no").cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), line.bitwiseAND(63).cast("int"))
    return rows.groupBy("extract_id", F.shiftright(line, 6).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_or(bit).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank_rows"),
        F.count(F.when(F.col("country_name").isNotNull() & ~has_series, 1)).alias("footer_rows"),
        F.count(F.when(has_series & value_missing, 1)).alias("missing_values"),
        F.count(F.when(F.col("country_name") == F.lit(hot_name), 1)).alias("hot_rows"),
        F.min("extracted_at").alias("first_extracted_at"),
    )


def run_extract_monitor(rows: DataFrame, out: str, available_now: bool = True):
    """Start the aggregation over the stream ``rows``; its snapshot goes under ``out``."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/blocks")

    writer = (
        line_blocks(rows)
        .writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", f"{out}/_checkpoint_blocks")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_profile(spark: SparkSession, out: str) -> DataFrame:
    """The current profile from the snapshot."""
    lines = F.coalesce(F.bit_count("lines"), F.lit(1))  # rows without a line number count as one line
    sums = {c: F.sum(c).alias(c) for c in ("rows", "blank_rows", "footer_rows", "missing_values", "hot_rows")}
    return spark.read.parquet(f"{out}/blocks").groupBy("extract_id").agg(
        sums["rows"],
        (F.sum("rows") - F.sum(lines)).alias("repeated_rows"),
        sums["blank_rows"],
        sums["footer_rows"],
        sums["missing_values"],
        sums["hot_rows"],
        F.min("first_extracted_at").alias("first_extracted_at"),
    )


def stream_extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the indicator extracts as a stream; return the profile once all have arrived."""
    out = stream_dir(spark, "extract-monitor", folder)
    run_extract_monitor(stream_source(spark, folder, src.INDICATOR_ROWS), out)
    return read_profile(spark, out)
