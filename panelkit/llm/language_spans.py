"""Language identification that also labels the spans of mixed-language texts.

Every word gets a score per language from the character trigrams it is made of.
The script of a word narrows the languages it can belong to.  A Viterbi pass
with a penalty for switching then finds the most likely sequence of languages,
so that a single borrowed word does not break a span but a quoted passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.code_points import SCRIPTS, code_points, folded_letters, script_of

TRIGRAM_BITS = 16
#: Labelled texts of each language that a model is fitted on, about.
TEXTS_PER_LANGUAGE = 5_000
SWITCH_PENALTY = 12.0
NOT_ITS_SCRIPT = -8.0
UNKNOWN = "und"
SEGMENT = 1 << 20
#: Bytes of text scored at a time; the scores take many times as much memory.
SLICE = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # (2 ** TRIGRAM_BITS, languages): log share among the languages
    scripts: np.ndarray  # (scripts, languages): NOT_ITS_SCRIPT where a language has no use for it


def trigram_buckets(letters: np.ndarray) -> np.ndarray:
    """A bucket for each letter with its two neighbours (0 where a word ends)."""
    padded = np.concatenate([[0], letters, [0]]).astype(np.uint64)
    mixed = padded[:-2] * np.uint64(0x9E3779B97F4A7C15)
    mixed += padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed += padded[2:] * np.uint64(0x165667B19E3779F9)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TRIGRAM_BITS)


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on the texts whose language is given.

    Of each language about ``per_language`` whole texts are used, chosen by
    hash.  Only trigram counts leave the workers.  Without any labelled text
    the model knows no language and calls every text unknown.
    """
    labelled = docs.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << TRIGRAM_BITS, 0), np.float32), np.zeros((len(SCRIPTS), 0), np.float32))
    keep = F.coalesce(*[F.when(F.col("lang") == k, min(1.0, per_language / n)) for k, n in sizes.items()])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < keep * (1 << 20))
    n_buckets = 1 << TRIGRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = folded_letters()
        counts = np.zeros((len(languages), n_buckets + len(SCRIPTS)), np.int64)
        for batch in text_slices(batches, SLICE):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes = code_points(text)
                letters = fold[codes]
                inside = letters > 0
                row = counts[languages.index(lang)]
                row[:n_buckets] += np.bincount(trigram_buckets(letters)[inside].astype(np.int64), minlength=n_buckets)
                row[n_buckets:] += np.bincount(script_of(codes[inside]), minlength=len(SCRIPTS))
        lang, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(cell.astype(np.int32)), pa.array(counts[lang, cell])],
            names=["lang", "cell", "n"],
        )

    counted = chosen.mapInArrow(count, "lang int, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    total = np.zeros((n_buckets + len(SCRIPTS), len(languages)))
    for lang, cell, n in counted.collect():  # at most one row per language and cell
        total[cell, lang] = n
    trigrams = total[:n_buckets] + 0.1
    trigrams = np.log(trigrams / trigrams.sum(0))
    trigrams -= trigrams.mean(1, keepdims=True)
    scripts = total[n_buckets:]
    used = scripts >= 0.01 * scripts.sum(0)
    narrowed = np.where(used | ~used.any(1, keepdims=True), 0.0, NOT_ITS_SCRIPT)
    return LanguageModel(languages, trigrams.astype(np.float32), narrowed.astype(np.float32))


def word_scores(text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and scores per language of each word (a run of letters)."""
    fold = folded_letters()
    starts, ends, scores = [], [], []
    at = 0
    while at < len(text):
        codes = code_points(text[at : at + SEGMENT])
        letters = fold[codes]
        if at + SEGMENT < len(text) and letters[-1] and not letters.all():
            letters = letters[: np.flatnonzero(letters == 0)[-1] + 1]  # the word goes on in the next segment
        inside = np.flatnonzero(letters)
        if len(inside):
            first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
            per_letter = model.trigrams[trigram_buckets(letters)[inside]]
            begin = inside[first]
            scores.append(np.add.reduceat(per_letter, first, axis=0) + model.scripts[script_of(codes[begin])])
            starts.append(begin + at)
            ends.append(inside[np.append(first[1:], len(inside)) - 1] + 1 + at)
        at += len(letters)
    if not scores:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(model.languages)), np.float32)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(scores)


def best_languages(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The most likely language of each word, for several texts at once.

    ``scores`` holds the words of all texts one after the other, ``lengths``
    their number in each text.  Texts advance together, word by word, so the
    number of numpy steps is that of the longest text.
    """
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts with a word at this position
    n_languages = scores.shape[1]
    best_before = np.zeros(len(scores), np.int32)
    stays = np.ones((len(scores), n_languages), bool)
    state = np.zeros((len(sizes), n_languages), np.float32)
    for t in range(longest):
        k = active[t]
        at = begins[:k] + t
        now = state[:k]
        if t:
            top = now.argmax(1)
            switched = now[np.arange(k), top, None] - penalty
            best_before[at] = top
            stays[at] = now >= switched
            now = np.maximum(now, switched)
        state[:k] = now + scores[at]
    chosen = np.zeros(len(scores), np.int32)
    current = state.argmax(1).astype(np.int32)  # of each text's last word, as finished texts keep their state
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = begins[:k] + t
        lang = current[:k]
        chosen[at] = lang
        current[:k] = np.where(stays[at, lang], lang, best_before[at])
    return chosen


def label_texts(texts: list[str], model: LanguageModel) -> tuple[list[str], list[float], list[list[dict]]]:
    """Language, share of letters and spans of each text."""
    names = model.languages
    langs, shares, spans = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    if not names or not texts:
        return langs, shares, spans
    words = [word_scores(text, model) for text in texts]
    lengths = np.array([len(w[0]) for w in words])
    chosen = best_languages(np.concatenate([w[2] for w in words]), lengths)
    ends_at = np.cumsum(lengths)
    for i, (start, end, _) in enumerate(words):
        if not len(start):
            continue
        own = chosen[ends_at[i] - lengths[i] : ends_at[i]]
        letters = np.bincount(own, end - start, len(names))
        top = int(letters.argmax())
        langs[i], shares[i] = names[top], float(letters[top] / letters.sum())
        first = np.flatnonzero(np.diff(own, prepend=-1))
        last = np.append(first[1:], len(own)) - 1
        spans[i] = [{"start": int(start[a]), "end": int(end[b]), "lang": names[own[a]]} for a, b in zip(first, last)]
    return langs, shares, spans


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, lang, score, spans`` for every row.

    ``spans`` is an array of ``struct<start, end, lang>`` in code points, from
    the first to the last letter of each stretch in one language.  ``lang`` is
    the language that covers most letters and ``score`` its share of them.  A
    text that is missing, empty or without letters gets ``und``, score 0 and no
    spans, as does every text if the model knows no language.  Whole texts are
    read, whatever their length.
    """
    docs = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            langs, shares, spans = label_texts(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs), pa.array(shares), pa.array(spans, span_type)],
                names=["doc_id", "lang", "score", "spans"],
            )

    schema = f"doc_id {id_type}, lang string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return docs.mapInArrow(label, schema)


def known_language_rows(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text has a language, with all their columns as they are.

    Rows are judged where they are read; nothing is shuffled.  Dropped are those
    that ``identify_languages`` calls ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE):
            langs, _, _ = label_texts([text or "" for text in batch.column(at).to_pylist()], shared.value)
            yield batch.filter(pa.array([lang != UNKNOWN for lang in langs]))

    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # names may hold dots
    return rows.mapInArrow(keep, rows.schema).toDF(*docs.columns)
