"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept; ``folder`` holds the other tables.  ``run`` stores what a
stage returns and reads it again, so a lost executor never costs more than the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import stored
from panelkit.llm.decontaminate import find_benchmark_items
from panelkit.llm.jaccard_groups import similar_documents
from panelkit.llm.language_spans import fit_languages, known_language_rows
from panelkit.llm.packing import pack_documents
from panelkit.llm.secret_scan import labelled_strings, likelihood_ratios, redact, scan_secrets
from panelkit.llm.word_encoder import tokenizer_file
from panelkit.sources.tables import read_table


def plain(docs: DataFrame) -> DataFrame:
    """The documents as ``key, text, c0, c1, ...``: ``key`` tells rows apart that are no copies.

    Their own column names may hold dots or be those that an operator adds, so
    they come back only at the end of a stage.
    """
    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    doc_id, text = (F.col(f"c{docs.columns.index(name)}") for name in ("doc_id", "text"))
    key = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), F.xxhash64(text).alias("text"))
    return rows.select(key.alias("key"), text.alias("text"), *rows.columns)


def as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` out of ``plain`` rows."""
    return rows.select(*[f"c{i}" for i in range(len(docs.columns))]).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any text in a known language, missing and empty texts among them."""
    return known_language_rows(docs, fit_languages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id.

    A missing id comes last; between different texts with one id a hash decides.
    Of repeated rows one stays.
    """
    rows = plain(docs)
    groups = similar_documents(rows.select("key", "text"), id_col="key")
    # joined and reduced by the same plain columns, so texts are shuffled once
    place = [F.xxhash64("key").alias("place"), F.col("key.text").alias("text_hash")]
    chosen = groups.where(F.col("component_id") == F.col("doc_id")).select(F.col("doc_id").alias("key")).select(place)
    kept = rows.drop("text").select("*", *place).join(chosen, ["place", "text_hash"], "left_semi")
    return as_before(kept.dropDuplicates(["place", "text_hash"]), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item; all others stay, with or without an id."""
    rows = plain(docs)
    found = find_benchmark_items(rows.select("key", "text"), read_table(spark, folder, "benchmark"), id_col="key")
    return as_before(rows.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts; every row stays, repeated and empty ones too."""
    scanned = scan_secrets(plain(docs), likelihood_ratios(labelled_strings(docs)))
    text = redact(F.col("text"), F.col("secret_spans"))
    changed = {f"c{docs.columns.index('text')}": text}
    if "n_chars" in docs.columns:
        changed[f"c{docs.columns.index('n_chars')}"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return as_before(scanned.withColumns(changed), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
