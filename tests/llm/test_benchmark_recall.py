"""How many benchmark items with as many edits as allowed are found, and none besides."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm.decontaminate import WORDS_PER_EDIT, ItemIndex, words_in


def edited(words: list[str], edits: int, draw: random.Random) -> list[str]:
    words = list(words)
    for k, at in enumerate(sorted(draw.sample(range(len(words)), edits), reverse=True)):
        words[at : at + 1] = draw.choice([[], [f"new{k}"], [words[at], f"more{k}"]])
    return words


@pytest.mark.parametrize("size", [5, 7, 8, 9, 10, 15, 16, 24, 33, 64, 100, 128, 200, 255, 300])
def test_items_are_found_with_all_allowed_edits(size):
    draw = random.Random(size)
    items = [[f"w{draw.randrange(5_000)}" for _ in range(size)] for _ in range(60)]
    index = ItemIndex(pa.array(range(60)), [" ".join(item) for item in items])
    found = total = 0
    for edits in sorted({0, 1, size // WORDS_PER_EDIT // 2, size // WORDS_PER_EDIT}):
        if edits > size // WORDS_PER_EDIT:
            continue
        for k, item in enumerate(items):
            text = [f"o{draw.randrange(5_000)}" for _ in range(80)]
            text[40:40] = edited(item, edits, draw)
            matches = index.matches(words_in([" ".join(text)])[0])
            assert {m[0] for m in matches} <= {k}
            found += bool(matches)
            total += 1
    assert found / total >= 0.95


def test_short_items_are_found_word_for_word():
    index = ItemIndex(pa.array([1, 2, 3]), ["two words", "", "one two three"])
    assert index.matches(words_in(["here are Two words and one two three"])[0]) == [(0, 2, 2, 0), (2, 5, 3, 0)]
    assert index.matches(np.zeros(0, np.uint64)) == []
