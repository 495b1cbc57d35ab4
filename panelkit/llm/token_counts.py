"""Token counts of whole texts by a two-tier word lookup, without any shuffle.

The first tier is a table of the words frequent enough to have an entry of
their own in the tokenizer's vocabulary, with their measured lengths.  Its size
is bounded by the vocabulary, so it can be broadcast whatever the corpus.  A
word that misses it is encoded once per Python worker and kept in that worker's
bounded cache.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.word_encoder import WordEncoder, words_of, worker_cache

COUNT_SCHEMA = "doc_id {id}, n_bytes long, n_tokens long"


def frequent_word_lengths(definition: str) -> dict[str, int]:
    """Token counts of the vocabulary's whole words that are plain ASCII letters."""
    model = json.loads(definition)["model"]
    end = model.get("end_of_word_suffix") or ""
    words = [
        w.removesuffix(end) for w in model["vocab"] if end and w.endswith(end) and w.removesuffix(end).isalpha()
    ]
    words = [w for w in words if w.isascii()]
    return dict(zip(words, WordEncoder(definition).length(words)))


def count_tokens(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """UTF-8 bytes and tokens of each text: ``doc_id, n_bytes, n_tokens``.

    Counts equal those of the tokenizer library on the whole text, without
    added special tokens, truncation or padding.  One row comes out for each
    row in, repeated and missing ids included; a missing or empty text has 0
    bytes and 0 tokens.  ``definition`` is the text of the tokenizer's file.
    """
    docs = id_and_text(docs, id_col, text_col)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, frequent_word_lengths(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        rare = worker_cache(definition, "length")
        for batch in text_slices(batches, 1 << 20):
            texts = batch.column("text").to_pylist()
            words = [words_of(text) for text in texts]
            known = [list(map(frequent.get, own)) for own in words]
            missed = [[w for w, n in zip(own, found) if n is None] for own, found in zip(words, known)]
            rare.learn(chain.from_iterable(missed))
            tokens = [sum(filter(None, found)) + sum(map(rare.__getitem__, own)) for found, own in zip(known, missed)]
            sizes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, COUNT_SCHEMA.format(id=id_type))
