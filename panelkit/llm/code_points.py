"""Per-character tables and views for numpy work on whole texts."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

#: Where a script (or a group of related ones) begins among the code points.
SCRIPT_STARTS = {
    0x0000: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "indic",
    0x0E00: "thai and lao",
    0x0F00: "tibetan",
    0x1000: "myanmar",
    0x10A0: "georgian",
    0x1100: "hangul",
    0x1200: "ethiopic",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "other",
    0x3400: "han",
    0xA000: "other",
    0xAC00: "hangul",
    0xD7B0: "other",
    0x20000: "han",
}
SCRIPTS = list(dict.fromkeys(SCRIPT_STARTS.values()))


@cache
def folded_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def script_of(codes: np.ndarray) -> np.ndarray:
    """Index into ``SCRIPTS`` of each code point."""
    starts = np.fromiter(SCRIPT_STARTS, np.uint32)
    index = np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()], np.uint8)
    return index[np.searchsorted(starts, codes, "right") - 1]
