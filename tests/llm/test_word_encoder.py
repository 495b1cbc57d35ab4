"""Words encoded together have the ids that the tokenizer gives them one by one."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from panelkit.llm.word_encoder import WordCache, WordEncoder, tokenizer_file


def test_ids_equal_those_of_single_words():
    definition = tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_str(definition), WordEncoder(definition)
    draw = random.Random(4)
    parts = ["a", "The", "'s", "1", "0", "00", "ß", "é", "́", "日本", "\t", "\r", "\xa0", "<|endoftext|>", "<|", "|>", ".", "Σ", "\x00", "😀"]
    words = ["", "0", *("".join(draw.choices(parts, k=draw.randint(1, 6))) for _ in range(3_000))]
    ids, lengths = own.ids(words)
    want = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert lengths.tolist() == list(map(len, want))
    assert ids.tolist() == [i for ids in want for i in ids]
    assert own.ids([])[0].tolist() == []
    packed = [np.array(ids, "<u4").tobytes() for ids in want]
    assert own.id_bytes(words) == packed
    assert own.length(words) == list(map(len, want))


def test_parts_that_recur_go_to_the_model_once(monkeypatch):
    definition = tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_str(definition), WordEncoder(definition)
    encoded = []
    monkeypatch.setattr(own, "_encoded", lambda texts, f=own._encoded: encoded.extend(texts) or f(texts))
    letters = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha()]
    signs = [chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'"]
    draw = random.Random(7)
    stems = ["".join(draw.choices(letters, k=draw.randint(1, 12))) for _ in range(500)]
    words = [stem + "".join(draw.choices(signs, k=k)) for stem in [*stems, *letters] for k in (0, 1, 3)]
    words = [word for word in words if "<|" not in word]
    got = own.id_bytes(words)
    assert got == [np.array(library.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert encoded == []


def test_the_cache_holds_all_words_of_a_slice_and_forgets_old_ones():
    asked = []
    cache = WordCache(lambda words: asked.extend(words) or [w.upper() for w in words], words=8)
    for start in range(0, 30, 3):
        words = [f"w{k}" for k in range(start, start + 6)]
        cache.learn(words)
        assert [cache[w] for w in words] == [w.upper() for w in words]
        assert len(cache) <= 6
    assert len(asked) < 60
