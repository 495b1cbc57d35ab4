"""Corpus jobs over stored tables: each takes ``(spark, folder)``.

The operators keep their own general interfaces; a job reads its table, applies
one operator with production settings and returns the digest columns that a
report or a comparison needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontaminate import find_benchmark_items
from panelkit.llm.exact_copies import exact_copies
from panelkit.llm.jaccard_groups import similar_documents
from panelkit.llm.language_spans import fit_languages, identify_languages
from panelkit.llm.packing import pack_documents
from panelkit.llm.quality_gam import fit_quality, score_quality
from panelkit.llm.repeated_text import remove_repeats
from panelkit.llm.secret_scan import KINDS, labelled_strings, likelihood_ratios, scan_secrets
from panelkit.llm.token_alignment import align_tokenizers
from panelkit.llm.token_counts import count_tokens
from panelkit.llm.url_rules import judge_urls, page_links
from panelkit.llm.word_encoder import tokenizer_bytes, tokenizer_file
from panelkit.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 4096
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's address, and the verdict it or its aliases give."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, page_links(pages), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted on three of four labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(4, 2)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model fitted on two of three labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~held_out(3, 1)))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned = scan_secrets(docs, likelihood_ratios(labelled_strings(docs)))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(listed("known_spans"), 256).alias("base_sha256"),
        listed("secret_spans").alias("spans"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into power-of-two sequences, with a checksum of the ids."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, tokenizer_file(TOKENIZER), longest=SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item, word for word or nearly so."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, by texts equal without white space."""
    return exact_copies(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut every document, with a digest of the groups."""
    byte_level, sentence_piece = ALIGNED_TOKENIZERS
    docs = read_table(spark, folder, "documents")
    aligned = align_tokenizers(docs, tokenizer_file(byte_level), tokenizer_bytes(sentence_piece))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
