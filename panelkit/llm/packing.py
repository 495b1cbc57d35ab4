"""Packing token sequences by splitting documents into power-of-two pieces.

A document of n tokens becomes full-length pieces and then one piece for each
binary digit of the rest, longest first.  Every piece is a training sequence of
its own: no sequence crosses documents and none needs padding, since batches are
drawn from buckets of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.word_encoder import words_of, worker_cache

PIECE_SCHEMA = "doc_id {id}, start long, length long, doc_tokens long, tokens binary"


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """Power-of-two lengths that sum to ``n_tokens``, none above ``longest``."""
    full, rest = divmod(n_tokens, longest)
    digits = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return [longest] * full + digits


def pack_documents(
    docs: DataFrame,
    definition: str,
    longest: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per sequence, with its place in the document and its token ids.

    Columns: ``doc_id``, ``start`` (tokens of the document before it),
    ``length`` (a power of two: the bucket to draw batches from), ``doc_tokens``,
    ``tokens`` (ids as little-endian unsigned 32-bit integers), ``sequence_id``
    (unique) and ``offset`` (0, as a sequence holds one piece).

    ``end_id`` closes every document, so a missing or empty text gives one
    sequence of length 1.  Repeated rows are packed each by itself.  Pieces are
    made where the text is read: there is no shuffle, and no sequence depends on
    another document.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    docs = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = worker_cache(shared.value, "id_bytes")
        for batch in text_slices(batches, 1 << 20):
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            texts = [words_of(text) for text in batch.column("text").to_pylist()]
            word_ids.learn(chain.from_iterable(texts))
            for row, words in enumerate(texts):
                ids = b"".join(map(word_ids.__getitem__, words)) + end
                at, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    totals.append(total)
                    pieces.append(ids[4 * at : 4 * (at + length)])
                    at += length
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, PIECE_SCHEMA.format(id=id_type)).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
