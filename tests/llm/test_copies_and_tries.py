"""Exact copies, the conversation trie and tokenizer alignment against plain loops over rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from conftest import rows_of
from panelkit.llm.conversation_trie import conversation_trie
from panelkit.llm.exact_copies import exact_copies
from panelkit.llm.parentheses import Parentheses, range_minima
from panelkit.llm.perfect_hash import PerfectHash
from panelkit.llm.token_alignment import TokenizerPair, align_tokenizers
from panelkit.llm.word_encoder import tokenizer_bytes, tokenizer_file


@pytest.mark.parametrize("filter_bits", [4, 27])  # a filter that is far too small changes nothing
def test_exact_copies_equal_a_plain_grouping(spark, filter_bits):
    draw = random.Random(1)
    texts = ["a b", "ab", " a\tb\n", "", None, " ", "a\xa0b", "x" * 300_000]
    rows = [(k, draw.choice(texts), "n") for k in range(300)] + [(k, f"own {k}", "n") for k in range(300, 400)]
    groups = defaultdict(list)
    for k, text, _ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), k))
    want = []
    for text, members in groups.items():
        keep, digest = min(members)[1], sha256(text.encode()).hexdigest()
        want += [(k, keep, len(members), k == keep, digest) for _, k in members]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    assert sorted(rows_of(exact_copies(docs, filter_bits=filter_bits))) == sorted(want)


def test_of_repeated_rows_and_missing_ids_one_stays(spark):
    docs = spark.createDataFrame([(7, "t")] * 3 + [(None, "t")] + [(None, "u")] * 2, "doc_id long, text string")
    found = rows_of(exact_copies(docs))
    assert sorted((r[1] or 0, r[2]) for r in found) == [(0, 2)] * 2 + [(7, 4)] * 4
    assert sum(r[3] for r in found) == 2
    assert rows_of(exact_copies(docs.limit(0))) == []


def trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), Counter()
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children.update(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(own) - 1) * (len(path[-1][1]) if path else 0)
    return [
        (
            min(own),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(own),
            children[path],
            leaves[path],
            saved[path],
            sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path)).encode()).hexdigest(),
        )
        for path, own in members.items()
    ]


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(2)
    conversations = {}
    for conv in range(1, 3_000):
        length = draw.choice([0, 1, 2, 3, 6])
        conversations[conv] = tuple((draw.choice(["user", ""]), draw.choice(["", "yes", "no, ünd"])) for _ in range(length))
    conversations |= {conv: (("user", "hello"),) * 400 for conv in range(5_000, 5_020)}  # long and equal
    rows = [(c, turn, role or None, text or None) for c, path in conversations.items() for turn, (role, text) in enumerate(path)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(rows_of(conversation_trie(turns, ids)), key=str) == sorted(trie(conversations), key=str)
    assert rows_of(conversation_trie(turns.limit(0))) == []


def test_parentheses_delimit_subtrees():
    draw = random.Random(3)
    for n in [1, 2, 63, 64, 65, 700]:
        depths = [0]
        for _ in range(n - 1):
            depths.append(draw.randint(max(1, depths[-1] - draw.randint(0, 90)), depths[-1] + 1))
        tree, open_nodes, parents, sizes = Parentheses(np.array(depths)), [], [], [1] * n
        for node, depth in enumerate(depths):
            open_nodes = open_nodes[:depth]
            parents.append(open_nodes[-1] if open_nodes else -1)
            open_nodes.append(node)
        for node in range(n - 1, 0, -1):
            sizes[parents[node]] += sizes[node]
        assert tree.sizes.tolist() == sizes and tree.parents().tolist() == parents
    assert range_minima(np.array([3, 1, 2]), np.array([0, 2, 0]), np.array([1, 3, 3])).tolist() == [3, 2, 1]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(5).integers(0, 1 << 62, 5_000, dtype=np.uint64)
    places = PerfectHash(keys)
    assert sorted(places.find(keys)) == list(range(len(places)))
    assert (places.find(keys | np.uint64(1 << 63)) == -1).all()
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_alignment_equals_whole_texts_cut_by_both_libraries(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")
    pair, draw = TokenizerPair(*files), random.Random(6)
    parts = [" ", "  ", "\n", "\t", "\r\n", "the", "Ab", "'s", "12", "é", "日本", "　", "\x1c", "<s>", "<|endoftext|>", "<0x41>", ".", ");\r", "́"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(1_500)]
    texts += [None, "lost ▁ sign", "x" * 20_000, " ", "\n", *texts[:50]]
    cut, counts = [], Counter()
    for text in texts:
        a = pair.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if text and not b"".join(map(pair.a_bytes.get, a)) == b"".join(map(pair.b_bytes.get, b)) == f" {text}".encode():
            a = b = []
        ends = [{e: k for k, e in enumerate(accumulate(len(p[i]) for i in ids), 1)} for p, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
        meet = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        links = [(a[i - 1], b[j - 1]) for i, j in meet]
        counts.update(links)
        groups = [
            ",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])) for (i, j), (k, m) in zip([(0, 0), *meet], meet)
        ]
        cut.append((a, b, links, ";".join(groups)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [
        (k, len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for k, (a, b, links, groups) in enumerate(cut)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(rows_of(align_tokenizers(docs, *files))) == want
    assert rows_of(align_tokenizers(docs.limit(0), *files)) == []
