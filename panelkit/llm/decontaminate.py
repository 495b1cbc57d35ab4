"""Finding benchmark items in documents, also when some words were changed.

Windows of a document are compared with the items by edit distance over words.
A random walk over the words (the CGK embedding) turns that into position-wise
agreement: two sequences that differ by few edits agree in most steps.  A few
sampled steps make a key, and windows and items that share a key in any of
several walks are compared exactly.

A window within the allowed distance shares at least four consecutive words with
its item: the words left unchanged fall into one stretch more than there are
edits.  So only windows around such a run are embedded.  Items of fewer words
allow no edit and are looked up as they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import id_and_text, text_slices
from panelkit.llm.shingles import mixed, word_hashes

#: One edit is allowed for every so many words of an item.
WORDS_PER_EDIT = 8
RUN = 4
SAMPLED_STEPS = 2
#: Items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
SIZE_CLASSES = [1, 2, 4, 8, 16, 32, 64, 128, 256]
#: Walks for items of each size class; longer items allow more edits, so more walks go astray.
WALKS = {size: 12 if size < 64 else 24 if size < 128 else 40 for size in SIZE_CLASSES}
MATCH_SCHEMA = "doc_id {id}, item_id {item}, start_word long, n_words long, edits long"


def words_in(texts: list[str]) -> list[np.ndarray]:
    """Hashes of each text's words, in lower case."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    starts, words = word_hashes(b" ".join(encoded))
    return np.split(words, np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded]))[:-1])


def run_hashes(words: np.ndarray, size: int = RUN) -> np.ndarray:
    """A hash of each ``size`` consecutive words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : len(total) + k]
    return mixed(total)


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, walk: int) -> np.ndarray:
    """Keys of the windows at ``starts`` for items of ``size`` words or more.

    In each step the walk notes the word it stands on; a random bit that depends
    on the step and the word decides whether it moves on.  The sampled steps lie
    in the first half of what a window of that size takes.
    """
    random = np.random.default_rng(1000 * walk + size)
    last = max(1, size * 3 // 2)
    sampled = set(random.integers(0, last, SAMPLED_STEPS).tolist())
    salts = random.integers(1, 1 << 63, last, dtype=np.uint64)
    padded = np.append(words, np.uint64(0))
    at = starts.copy()
    keys = np.full(len(starts), walk * 1000 + size, np.uint64)
    for step in range(max(sampled) + 1):
        here = padded[np.minimum(at, len(words))]
        if step in sampled:
            keys = mixed(keys ^ here) + np.uint64(step)
        at += ((here ^ salts[step]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(63)).astype(np.int64)
    return keys


def size_class(n: int) -> int:
    return max(c for c in SIZE_CLASSES if c <= n)


def edits_from(window: list[int], item: list[int], allowed: int) -> tuple[int, int] | None:
    """Least edits that turn a start of ``window`` into ``item``, and its length.

    None if it takes more than ``allowed``.
    """
    beyond = allowed + 1
    row = [min(j, beyond) for j in range(len(window) + 1)]
    for i, word in enumerate(item, 1):
        low, high = max(1, i - allowed), min(len(window), i + allowed)
        new = [beyond] * (len(window) + 1)
        if i <= allowed:
            new[0] = i
        for j in range(low, high + 1):
            new[j] = min(row[j - 1] + (window[j - 1] != word), row[j] + 1, new[j - 1] + 1)
        row = new
        if min(row) > allowed:
            return None
    least = min(row)
    return (least, row.index(least)) if least <= allowed else None


class ItemIndex:
    """Items by run of words and by the keys of their walks."""

    def __init__(self, ids: pa.Array, texts: list[str]):
        self.ids = ids
        self.words = words_in(texts)
        self.runs = np.unique(np.concatenate([run_hashes(w) for w in self.words] or [np.zeros(0, np.uint64)]))
        self.longest = max(map(len, self.words), default=0)
        self.keys: dict[tuple[int, int], dict[int, list[int]]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}  # items shorter than a run, by size and hash
        for i, words in enumerate(self.words):
            if len(words) < RUN:
                if len(words):
                    key = int(run_hashes(words, len(words))[0])
                    self.short.setdefault(len(words), {}).setdefault(key, []).append(i)
                continue
            size = size_class(len(words))
            for walk in range(WALKS[size]):
                key = int(walk_keys(words, np.zeros(1, np.int64), size, walk)[0])
                self.keys.setdefault((size, walk), {}).setdefault(key, []).append(i)

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``item, start, length, edits`` of the items found among ``words``."""
        return self._short_matches(words) + self._near_matches(words)

    def _short_matches(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        found = []
        for size, items in self.short.items():
            runs = run_hashes(words, size)
            for at in np.flatnonzero(np.isin(runs, np.fromiter(items, np.uint64, len(items)))).tolist():
                found += [(item, at, size, 0) for item in items[int(runs[at])]]
        return found

    def _near_matches(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        if not len(self.runs) or len(words) < RUN:
            return []
        runs = run_hashes(words)
        hits = np.flatnonzero(self.runs[np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)] == runs)
        if not len(hits):
            return []
        near = np.zeros(len(words) + 1, np.int64)
        np.add.at(near, np.maximum(hits - self.longest, 0), 1)
        np.add.at(near, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        votes: Counter = Counter()
        for (size, walk), items in self.keys.items():
            keys = walk_keys(words, starts, size, walk)
            known = np.fromiter(items, np.uint64, len(items))
            for at in np.flatnonzero(np.isin(keys, known)):
                for item in items[int(keys[at])]:
                    votes[item, int(starts[at])] += 1
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        for (item, start), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0])):
            own = found.setdefault(item, [])
            target = self.words[item]
            if any(start < s + n and s < start + len(target) for _, s, n, _ in own):
                continue
            allowed = len(target) // WORDS_PER_EDIT
            match = edits_from(words[start : start + len(target) + allowed].tolist(), target.tolist(), allowed)
            if match:
                own.append((item, start, match[1], match[0]))
        return sorted(m for own in found.values() for m in own)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, edits``: a row per place an item is found.

    An item is found where at most one word in eight was changed, left out or
    added; case does not count.  Items of fewer than eight words are found word for
    word only; missing and empty texts match nothing.  Repeated rows are reported each by themselves.
    Items are broadcast ``ITEMS_PER_PASS`` at a time, whatever their number.
    """
    docs = id_and_text(docs, id_col, text_col)
    items = id_and_text(items, item_id_col, item_text_col)
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    types = {"id": docs.schema["doc_id"].dataType.simpleString(), "item": items.schema["doc_id"].dataType.simpleString()}
    found = None
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).toArrow()
        part_found = docs.mapInArrow(_search(docs, rows), MATCH_SCHEMA.format(**types))
        found = part_found if found is None else found.union(part_found)
    return found


def _search(docs: DataFrame, rows: pa.Table):
    index = ItemIndex(rows.column("doc_id").combine_chunks(), rows.column("text").to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in text_slices(batches, 4 << 20):
            at, found = [], []
            for row, words in enumerate(words_in(batch.column("text").to_pylist())):
                for match in index.matches(words):
                    at.append(row)
                    found.append(match)
            if found:
                item, start, length, edits = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(at)),
                        index.ids.take(pa.array(item)),
                        *[pa.array(x, pa.int64()) for x in (start, length, edits)],
                    ],
                    names=["doc_id", "item_id", "start_word", "n_words", "edits"],
                )

    return search
