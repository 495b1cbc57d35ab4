"""Encoding texts word by word through a bounded cache in each Python worker.

A byte-pair tokenizer that splits at white space gives a text the ids of its
words, one after the other.  So a word is encoded once per worker and then
looked up, which is many times faster than encoding every text in full and
gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import chain, compress, pairwise

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
LONGEST_CACHED_WORD = 64
#: Ends each word where many are encoded together.
MARK = "0"
TOGETHER = 100
#: How the tokenizer splits words, and words that this leaves as letters and then signs.
#: Python and the tokenizer agree on what these letters are in lower case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
CACHED_PARTS = 300_000


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return tokenizer_bytes(name, folder).decode()


def byte_letters() -> dict[int, str]:
    """Byte-level alphabet: printable bytes stand for themselves, others for U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids of single words, exactly as the tokenizer gives them in a text.

    The tokenizer must lower-case, split by a pattern that never crosses white
    space and add no space of its own; anything else is refused.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        split, level = parts["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or level["add_prefix_space"] or not split["invert"]:
            raise ValueError("the tokenizer does not encode words independently of each other")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self._mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._splits_simply = split["pattern"] == {"Regex": SPLIT}
        self._model, self._letters = self.tokenizer.model, byte_letters()
        self._parts: dict[str, bytes] = {"": b""}
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many belong to each.

        Many words are encoded as one text, each followed by a mark: a digit that
        is always a token of its own.  Words that hold the digit or could be part
        of a special token are encoded by themselves.
        """
        plain = [MARK not in word and "<|" not in word for word in words]
        marked = [f"{word} {MARK} " for word in compress(words, plain)]
        texts = ["".join(marked[i : i + TOGETHER]) for i in range(0, len(marked), TOGETHER)]
        ids, _ = self._encoded(texts)
        marks = np.flatnonzero(ids == self._mark)
        if len(marks) != len(marked):
            raise ValueError("the tokenizer does not keep digits apart")
        ids = np.delete(ids, marks)
        counts = np.diff(marks, prepend=-1) - 1
        if len(marked) == len(words):
            return ids, counts
        others, own = self._encoded([word for word, ok in zip(words, plain) if not ok])
        sizes = np.zeros(len(words), np.int64)
        sizes[plain], sizes[~np.array(plain)] = counts, own
        from_plain = np.repeat(plain, sizes)
        together = np.zeros(sizes.sum(), np.uint32)
        together[from_plain], together[~from_plain] = ids, others
        return together, sizes

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.array(list(map(len, found)), np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def id_bytes(self, words: list[str]) -> list[bytes]:
        """The ids as little-endian unsigned 32-bit integers.

        Most words are letters with signs behind them.  Their two parts need no
        normalising or splitting and recur in other words, so each goes to the
        tokenizer's model once.
        """
        if len(self._parts) > CACHED_PARTS:
            self._parts = {"": b""}
        parts, out, others = self._parts, [], []
        for word in words:
            simple = SIMPLE.fullmatch(word) if self._splits_simply and "<|" not in word else None
            if simple:
                letters, signs = simple.groups()
                ids = parts.get(letters := letters.lower()) or self._part(letters)
                out.append(ids + (parts.get(signs) or self._part(signs)) if signs else ids)
            else:
                others.append(len(out))
                out.append(b"")
        ids, lengths = self.ids([words[at] for at in others])
        data = ids.astype("<u4").tobytes()
        for at, (i, j) in zip(others, pairwise([0, *(4 * np.cumsum(lengths)).tolist()])):
            out[at] = data[i:j]
        return out

    def _part(self, part: str) -> bytes:
        spelt = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
        ids = b"".join([self._id_bytes[token.id] for token in self._model.tokenize(spelt)])
        if len(part) <= LONGEST_CACHED_WORD:
            self._parts[part] = ids
        return ids

    def length(self, words: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in self.id_bytes(words)]


class WordCache(dict):
    """Values of words, computed together for the words of a slice and kept in two generations.

    When the young generation is full it becomes the old one, so words in use
    survive and the worker's memory stays bounded whatever the vocabulary.
    """

    def __init__(self, values: Callable[[list[str]], list], words: int = CACHED_WORDS):
        super().__init__()
        self._values, self._half, self._old, self._long = values, words // 2, {}, []

    def learn(self, words: Iterable[str]) -> None:
        """Make sure that all of these words are in the cache."""
        for word in self._long:
            self.pop(word, None)
        needed = set(words)
        new = needed.difference(self)
        if len(self) + len(new) > self._half:
            self._old = dict(self)
            self.clear()
            new = needed
        known = new.intersection(self._old)
        self.update((word, self._old[word]) for word in known)
        fresh = list(new - known)
        self.update(zip(fresh, self._values(fresh)))
        self._long = [word for word in fresh if len(word) > LONGEST_CACHED_WORD]


def words_of(text: str) -> list[str]:
    """The text cut at blanks and line feeds; other white space stays inside a word."""
    return text.replace("\n", " ").split(" ")


_WORKER: dict[tuple[int, str], WordCache] = {}


def worker_cache(definition: str, kind: str) -> WordCache:
    """This worker's cache of ``WordEncoder.<kind>``, kept from task to task."""
    key = (hash(definition), kind)
    if key not in _WORKER:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        _WORKER[key] = WordCache(getattr(WordEncoder(definition), kind))
    return _WORKER[key]
