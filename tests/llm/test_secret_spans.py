"""The secret scan against plain loops, and on very long texts.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

from panelkit.llm import secret_scan
from panelkit.llm.arrays import BLOCK, running
from panelkit.llm.secret_scan import CANDIDATE, FIRST, KINDS, KNOWN_FORMS, SPAN

HEX = "0123456789abcdef"


def plain_spans(text: str, ratios: list[float]) -> list[tuple]:
    known = []
    for kind, (pattern, group, least) in KNOWN_FORMS.items():
        known += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    extra = []
    for m in re.finditer(CANDIDATE, text):
        codes = [ord(c) - FIRST for c in m[0]]
        gain = sum(round(ratios[a * SPAN + b], 3) for a, b in zip(codes, codes[1:])) / (len(codes) - 1)
        if gain >= 0.5 and not any(s < m.end() and m.start() < e for s, e, _ in known):
            extra.append((m.start(), m.end(), "random"))
    return sorted(known + extra, key=lambda s: (s[0], KINDS.index(s[2])))


def plain_redaction(text: str, spans: list[tuple]) -> str:
    out, at = "", 0
    for start, end, _ in spans:
        if start > at or at == 0:
            out += text[at:start] + "[SECRET]"
        at = max(at, end)
    return out + text[at:]


def made_up_text(seed: int, parts: int) -> str:
    pick = random.Random(seed)
    letters = string.ascii_letters + string.digits

    def piece() -> str:
        return pick.choice(
            [
                "Wörter 𝒳 und words ",
                "token=",
                "password: '",
                "api_key = " + "".join(pick.choices(letters, k=pick.choice([3, 8, 30]))) + pick.choice(["\n", " ", "/"]),
                "AKIA" + "".join(pick.choices(string.ascii_uppercase, k=pick.choice([5, 16, 20]))),
                "".join(pick.choices(HEX, k=pick.choice([10, 24, 40]))) + pick.choice(["", " ", "-"]),
                "".join(pick.choices(letters, k=pick.choice([12, 25]))) + pick.choice(["", " ", "="]),
                "an-extraordinarily-long-identifier ",
            ]
        )

    return "".join(piece() for _ in range(parts))


@pytest.fixture(scope="module")
def ratios(spark):
    letters = string.ascii_letters + string.digits
    samples = [("".join(random.Random(k).choices(letters, k=30)), True) for k in range(200)]
    samples += [(w, False) for w in "an extraordinarily long identifier with ordinary words".split() * 20]
    return secret_scan.likelihood_ratios(spark.createDataFrame(samples, "value string, random boolean"))


def scanned(spark, texts, ratios):
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), ratios)
    clean = secret_scan.redact(F.col("text"), F.col("secret_spans")).alias("clean")
    rows = found.select("doc_id", "secret_spans", clean).orderBy("doc_id").collect()
    return [([(s.start, s.end, s.kind) for s in r.secret_spans], r.clean) for r in rows]


def test_spans_and_redaction_equal_plain_loops(spark, ratios):
    texts = ["", "no secrets", "token=abcdef", *[made_up_text(seed, 40) for seed in range(60)], made_up_text(99, 3 * BLOCK)]
    kinds = set()
    for text, (spans, clean) in zip(texts, scanned(spark, texts, ratios)):
        assert spans == plain_spans(text, ratios)
        assert clean == plain_redaction(text, spans)
        kinds |= {kind for *_, kind in spans}
    assert kinds == set(KINDS)


def test_running_totals_over_several_blocks(spark):
    for n in (0, 1, BLOCK, BLOCK + 1, 3 * BLOCK + 5):
        values = [k * 7 % 11 for k in range(n)]
        row = spark.createDataFrame([(values,)], "v array<int>")
        sums, tops = row.select(running(F.col("v"), lambda a, b: a + b), running(F.col("v"), F.greatest)).first()
        assert sums == [sum(values[:k]) for k in range(n)]
        assert tops == [max(values[:k], default=0) for k in range(n)]


def test_a_text_with_very_many_secrets(spark, ratios):
    pick = random.Random(5)
    text = " ".join("".join(pick.choices(HEX, k=28)) for _ in range(20_000))
    start = time.monotonic()
    ((spans, clean),) = scanned(spark, [text], ratios)
    assert len(spans) == 20_000 and clean == " ".join(["[SECRET]"] * 20_000)
    assert time.monotonic() - start < 60


def test_random_strings_are_told_without_known_samples(spark):
    words = [("a" * 1_000_000, False)] + [(w, False) for w in "extraordinarily long identifier with ordinary words".split() * 50]
    ratios = secret_scan.likelihood_ratios(spark.createDataFrame(words, "value string, random boolean"))
    text = "key q7Zp2XvB9kLmT4wRs8NdYc3H and extraordinarily-long-identifier"
    assert scanned(spark, [text], ratios)[0][0] == [(4, 28, "random")]
    only_random = spark.createDataFrame([("q7Zp2XvB9kLm", True)], "value string, random boolean")
    assert set(secret_scan.likelihood_ratios(only_random)) == {0.0}
