"""Exact copies among documents, found by two passes over their text hashes.

The first pass notes in a Bloom filter which hashes are possibly repeated.  The
second tests every document against it: only the possible copies are shuffled
and compared by their full SHA-256, all others pass straight through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import stored

WHITE_SPACE = " \t\n\v\f\r"
#: Bits of the filter as a power of two; 27 makes it 16 MB however large the corpus.
FILTER_BITS = 27
#: A group with more than this share of the possible copies is large; so there are at most 10,000.
LARGE_SHARE = 1e-4


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def repeated_positions(hashes: DataFrame, bits: int) -> DataFrame:
    """The filter ``bucket, bitmap``: a bit for each position that several rows take.

    Only positions and their counts are shuffled, combined within each task
    first.  The result holds at most ``2 ** bits`` bits.
    """
    taken = hashes.groupBy("position").count().where("count > 1")
    return taken.groupBy(F.bitmap_bucket_number("position").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap")
    )


def bit_is_set(bitmap: Column, bit: Column) -> Column:
    """Whether a bit of a bitmap is set; false where there is no bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are copies when they are identical without ASCII white space.  Of each
    group the row with the most code points in its original text stays, then
    the one with the smallest id (a missing id comes last); ``keep_id`` is its
    id.  Exactly one row of a group has ``kept`` set, also where whole rows are
    repeated.  A missing text counts as an empty one, and all texts without
    other characters are copies of each other.  Other columns are not read.

    The filter has one size for every corpus.  Once documents outnumber its
    bits, more of them are shuffled than need be, as short records of id and
    hash; the result stays the same.  Texts are never shuffled.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(without_white_space(text), 256))
    rows = stored(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"), F.length(text).alias("n_chars"), digest.alias("digest")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rows = rows.withColumn("position", F.pmod(F.xxhash64("digest"), F.lit(1 << filter_bits)) + 1)
    repeated = stored(repeated_positions(rows, filter_bits))
    tested = rows.join(
        F.broadcast(repeated), F.bitmap_bucket_number("position") == F.col("bucket"), "left"
    ).select(
        "doc_id", "n_chars", "digest", "row", bit_is_set(F.col("bitmap"), F.bitmap_bit_position("position")).alias("possible")
    )

    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = stored(
        tested.where("possible")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), first)
        .where("group_size > 1")
        .select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    )
    copies = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") > copies * LARGE_SHARE
    # large groups are few by arithmetic, so their many members need no shuffle
    known = tested.join(F.broadcast(groups.where(large)), "digest", "left")
    settled = known.where(~F.col("possible") | F.col("group_size").isNotNull())
    open_rows = known.where(F.col("possible") & F.col("group_size").isNull()).select("doc_id", "digest", "row", "possible")
    compared = open_rows.join(groups.where(~large), "digest", "left")
    columns = ["doc_id", "digest", "row", "group_size", "keep_id", "keep_row"]
    alone = F.col("group_size").isNull()
    return settled.select(columns).union(compared.select(columns)).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
