"""Aligning two tokenizers on the same texts, and how often their tokens meet.

Two tokens are linked where they end at the same byte.  One of them then ends
with the other's bytes, so the pairs that can ever be linked follow from the two
vocabularies: some 300,000, however large the corpus.  A minimal perfect hash
gives each of them a place in a dense vector of counts.  The first pass over the
documents sums these vectors up in a tree; the second aligns the documents again
and looks their links up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, compress, pairwise, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.perfect_hash import PerfectHash
from panelkit.llm.word_encoder import byte_letters

#: White space as the byte-level tokenizer's pattern sees it.
SPACE = " \t-\r\x85\xa0  -     　"
PLAIN_WORDS = re.compile("[ \n]+[^ \n]*").findall
OTHER_SPACE = re.compile(f"[{SPACE.replace(' ', '', 1)}]".replace("\t-\r", "\t\v\f\r")).search
WORD_STARTS = re.compile(f"(?<=[^{SPACE}])(?=[ \n])")
CACHED_WORDS = 500_000
CACHED_LETTERS = 8 << 20
#: Vectors are added up in so many tasks, then in fewer.
TREE = (64, 8, 1)
ALIGNED_SCHEMA = (
    "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


def words_of(text: str) -> list[str]:
    """The text, behind a blank, cut where white space that starts with a blank or line feed begins.

    No token of either tokenizer reaches across such a place.
    """
    text = " " + text
    return WORD_STARTS.split(text) if OTHER_SPACE(text) else PLAIN_WORDS(text)


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece one (B), with the bytes of their tokens."""

    def __init__(self, definition: str, pieces: bytes):
        parts = json.loads(definition)
        level = parts["pre_tokenizer"]
        if parts["normalizer"] or level["type"] != "ByteLevel" or level["add_prefix_space"]:
            raise ValueError("the first tokenizer must be a plain byte-level one")
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = {letter: byte for byte, letter in byte_letters().items()}
        special = {t["content"] for t in parts["added_tokens"]}
        self.a_bytes = {
            i: bytes(letters[c] for c in token) for token, i in self.a.get_vocab().items() if token not in special
        }
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = {i: b.id_to_piece(i) for i in range(b.get_piece_size()) if not b.is_control(i) and not b.is_unknown(i)}
        if any(re.search("[^▁][▁\n]|\n.", name) for name in names.values()):
            raise ValueError("the second tokenizer has pieces that reach across words")
        self.b_bytes = {
            i: bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in names.items()
        }
        self.blank = b.piece_to_id("▁")
        ids = range(max(*self.a_bytes, *self.b_bytes) + 1)
        self._written = [f"{i}{sign}" for i in ids for sign in ",|;"]

    def possible_pairs(self) -> np.ndarray:
        """Keys of all pairs of which one token ends with the other."""
        a_ids, b_ids = {}, {}
        for tokens, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids)):
            for i, token in tokens.items():
                ids.setdefault(token, []).append(i)
        pairs = {
            (a, b)
            for ids, others, turned in ((a_ids, b_ids, False), (b_ids, a_ids, True))
            for token, own in ids.items()
            for start in range(len(token))
            for other in others.get(token[start:], ())
            for one in own
            for a, b in [(other, one) if turned else (one, other)]
        }
        return np.array([a << 32 | b for a, b in pairs], np.uint64)

    def encoded(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each word by A and by B; every word starts with a blank or a line feed."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        # B puts a blank before every text, save an empty one
        return a, [ids[w[0] != " " :] or [self.blank] for w, ids in zip(words, b)]

    def gives_back(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether both tokenizers' bytes are those of the words."""
        text = "".join(words).encode()
        return all(
            b"".join(map(parts.get, chain.from_iterable(ids), repeat(b""))) == text
            for parts, ids in ((self.a_bytes, a), (self.b_bytes, b))
        )

    def aligned(self, a: list[list[int]], b: list[list[int]]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups of each word as text, its number of links, and the keys of all links.

        All words are aligned at once, as one text whose tokens give it back in full.
        """
        sides, ends = [], []
        for parts, ids in ((self.a_bytes, a), (self.b_bytes, b)):
            flat = list(chain.from_iterable(ids))
            sides.append(np.array(flat, np.int64))
            ends.append(np.cumsum([len(parts[i]) for i in flat]))
        _, *meet = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = sides[0][meet[0]] << 32 | sides[1][meet[1]]
        # a group's tokens of A come first, then those of B; each is written with the sign that follows it
        order = np.argsort(
            np.concatenate([np.searchsorted(at, np.arange(len(ids))) * 2 + k for k, (at, ids) in enumerate(zip(meet, sides))]),
            kind="stable",
        )
        signs = [np.zeros(len(ids), np.int64) for ids in sides]
        signs[0][meet[0]], signs[1][meet[1]] = 1, 2
        written = list(
            map(self._written.__getitem__, (np.concatenate(sides) * 3 + np.concatenate(signs))[order].tolist())
        )
        n_tokens = np.cumsum(list(map(len, a))) + np.cumsum(list(map(len, b)))
        groups = ["".join(written[i:j])[:-1] for i, j in pairwise([0, *n_tokens.tolist()])]
        n_links = np.diff(np.searchsorted(meet[0], np.cumsum([0, *map(len, a)])))
        return groups, n_links, links.astype(np.uint64)


class WordTable:
    """Words met so far with their alignment, in rows; a word is aligned once.

    Once it holds ``CACHED_WORDS`` words or ``CACHED_LETTERS`` letters it is to
    be replaced by its ``frequent`` part, so a worker's memory stays bounded.
    """

    def __init__(self, tokenizers: TokenizerPair, pairs: PerfectHash):
        self.tokenizers, self._pairs = tokenizers, pairs
        self._rows: dict[str, int] = {}
        self._letters = 0
        self.groups: list[str] = []
        self.lost = np.zeros(0, bool)  # a tokenizer did not give the word back
        self.n_tokens = np.zeros((0, 2), np.int64)
        self.n_links = np.zeros(0, np.int64)
        self.links = np.zeros(0, np.int64)  # places in the vectors, of all rows one after the other
        self._uses = np.zeros(0, np.int64)

    @property
    def full(self) -> bool:
        return len(self._rows) > CACHED_WORDS or self._letters > CACHED_LETTERS

    def frequent(self) -> WordTable:
        """A table of the words met more than once, if these are few enough to leave it room."""
        table = WordTable(self.tokenizers, self._pairs)
        words = list(self._rows)
        keep = (self._uses > 1) & ~self.lost
        letters = sum(map(len, compress(words, keep)))
        if keep.sum() > CACHED_WORDS // 2 or letters > CACHED_LETTERS // 2:
            return table
        table._add(list(compress(words, keep)))
        table.groups = list(compress(self.groups, keep))
        table.n_tokens, table.n_links = self.n_tokens[keep], self.n_links[keep]
        table.links = self.links[np.repeat(keep, self.n_links)]
        table._uses = self._uses[keep] // 4
        return table

    def _learn(self, words: list[str]) -> None:
        a, b = self.tokenizers.encoded(words)
        if not self.tokenizers.gives_back(words, a, b):
            kept = [self.tokenizers.gives_back([w], [i], [j]) for w, i, j in zip(words, a, b)]
            self._add([w for w, ok in zip(words, kept) if not ok], lost=True)
            words, a, b = (list(compress(values, kept)) for values in (words, a, b))
        groups, n_links, links = self.tokenizers.aligned(a, b)
        self.n_tokens = np.concatenate([self.n_tokens, np.array([list(map(len, a)), list(map(len, b))], np.int64).T])
        self.n_links = np.append(self.n_links, n_links)
        self.links = np.append(self.links, self._pairs.find(links))
        self.groups += groups
        self._add(words)

    def _add(self, words: list[str], lost: bool = False) -> None:
        self._rows.update(zip(words, range(len(self._rows), len(self._rows) + len(words))))
        self._letters += sum(map(len, words))
        self.lost = np.append(self.lost, np.full(len(words), lost))
        if lost:
            self.groups += [""] * len(words)
            self.n_links = np.append(self.n_links, np.zeros(len(words), np.int64))
            self.n_tokens = np.concatenate([self.n_tokens, np.zeros((len(words), 2), np.int64)])

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of the texts, and how many belong to each; none for a lossy text."""
        words = [words_of(text) if text else [] for text in texts]
        sizes = np.array(list(map(len, words)))
        words = list(chain.from_iterable(words))
        if new := set(words).difference(self._rows):
            self._learn(list(new))
        rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        uses = np.bincount(rows, minlength=len(self.groups))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        lost = self.lost[rows]
        if lost.any():
            text = np.repeat(np.arange(len(sizes)), sizes)
            spoilt = np.isin(np.arange(len(sizes)), text[lost])
            rows, sizes = rows[~spoilt[text]], np.where(spoilt, 0, sizes)
        return rows, sizes


_WORKER: dict[int, WordTable] = {}


def _worker_table(files: tuple[str, bytes], pairs: PerfectHash) -> WordTable:
    """This worker's words, kept from task to task and from the first pass to the second."""
    key = hash(files)
    table = _WORKER.get(key)
    if table is None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        table = _WORKER[key] = WordTable(TokenizerPair(*files), pairs)
    elif table.full:
        table = _WORKER[key] = table.frequent()
    return table


def _text_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    before = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0)])
    ends = np.cumsum(sizes)
    return before[ends] - before[ends - sizes]


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for counts in batch.column("counts"):
            total = total + np.frombuffer(counts.as_buffer(), np.int64)
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])


def align_tokenizers(
    docs: DataFrame, definition: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How two tokenizers cut each text, and how usual their links are in the corpus.

    ``definition`` is the text of a byte-level tokenizer's file (A), ``pieces``
    the content of a sentence-piece model (B).  Both read the text behind one
    blank; strings of special tokens are ordinary text.  Columns: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between the places
    where tokens of both end), ``n_links`` (pairs of tokens that end together),
    ``n_best`` (links whose pair is the most frequent one of its B token in the
    whole corpus, ties included), ``count_sum`` (the corpus-wide counts of all
    links added up) and ``groups``: ids as ``a1,a2|b1;a3|b2,b3``.

    A text that is missing or empty, or that a tokenizer does not give back byte
    for byte, has no tokens: zeros and an empty string, and its links count
    nowhere.  Repeated rows are each counted and reported.
    """
    docs = id_and_text(docs, id_col, text_col)
    context = docs.sparkSession.sparkContext
    files = context.broadcast((definition, pieces))
    pairs = PerfectHash(TokenizerPair(definition, pieces).possible_pairs())
    places = context.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(places.value), np.int64)
        table, seen = None, np.zeros(0, np.int64)

        def add() -> None:
            times = np.repeat(seen, table.n_links[: len(seen)])
            counts[:] += np.bincount(table.links[: len(times)], times, len(counts)).astype(np.int64)

        for batch in text_slices(batches, 2 << 20):
            current = _worker_table(files.value, places.value)
            if table is not current:
                if table:
                    add()
                table, seen = current, np.zeros(0, np.int64)
            rows, _ = table.of_texts(batch.column("text").to_pylist())
            now = np.bincount(rows, minlength=len(table.groups))
            now[: len(seen)] += seen
            seen = now
        if table:
            add()
            yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], names=["counts"])

    vectors = docs.select("text").mapInArrow(count, "counts binary")
    for tasks in TREE:
        vectors = vectors.repartition(tasks).mapInArrow(_added, "counts binary")
    summed = vectors.first()
    counts = np.frombuffer(summed["counts"], np.int64) if summed else np.zeros(len(pairs), np.int64)
    b_ids = (pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(int(b_ids.max()) + 1, np.int64)
    np.maximum.at(most, b_ids, counts)
    frequent = context.broadcast((counts, counts == most[b_ids]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = frequent.value
        for batch in text_slices(batches, 2 << 20):
            table = _worker_table(files.value, places.value)
            rows, sizes = table.of_texts(batch.column("text").to_pylist())
            per_link = np.stack([best[table.links], counts[table.links]], 1)
            per_word = np.column_stack([table.n_tokens, table.n_links, table.n_links, _text_sums(per_link, table.n_links)])
            groups = list(map(table.groups.__getitem__, rows.tolist()))
            ends = np.cumsum(sizes).tolist()
            texts = [";".join(groups[end - size : end]) for end, size in zip(ends, sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, _text_sums(per_word[rows], sizes).T), pa.array(texts, pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    return docs.mapInArrow(look_up, ALIGNED_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString()))
