"""Finding credentials in texts: known forms, and strings that look random.

Known forms are matched by pattern.  Other long strings are compared under two
character Markov models, one of random strings and one of ordinary identifiers;
where the log-likelihood ratio per character favours random, the string is
reported too.  All of it is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.arrays import in_blocks, running, with_value

#: name -> (pattern, group whose length counts, least length)
KNOWN_FORMS = {
    "assign": (
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*KNOWN_FORMS, RANDOM]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z_-]{8,}"
#: Candidates and samples hold the characters from + to z only.
FIRST, SPAN = ord("+"), ord("z") - ord("+") + 1
#: Samples of a first character that count as much as the overall share of the second.
WEIGHT_OF_SINGLES = 8
#: Documents that the samples are taken from, about; secrets are rare, words are not.
DOCUMENTS_FOR_SECRETS = 20_000
DOCUMENTS_FOR_WORDS = 1_000


def match_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, rank, kind, end>>``.

    Positions are in code points, the end exclusive.  A match whose group is
    shorter than ``least`` is left out after matching, so the text it covers is
    not searched again.
    """
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def measured(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
        return F.zip_with(
            gaps,
            found,
            lambda gap, match: F.struct(
                F.length(gap).alias("gap"),
                F.length(match).alias("whole"),
                F.length(F.regexp_extract(match, pattern, group)).alias("size"),
            ),
        )

    def placed(matches: Column) -> Column:
        before = running(F.transform(matches, lambda m: m["gap"] + m["whole"]), lambda a, b: a + b)
        places = F.zip_with(matches, before, lambda m, b: F.struct(m.alias("match"), (b + m["gap"]).alias("start")))
        long_enough = F.filter(places, lambda p: p["match"]["size"] >= least)
        return F.transform(
            long_enough,
            lambda p: F.struct(
                p["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                F.lit(kind).alias("kind"),
                (p["start"] + p["match"]["whole"]).alias("end"),
            ),
        )

    spans = with_value(with_value(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), measured), placed)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of all known forms, by start and then in the order of ``KNOWN_FORMS``."""
    return F.array_sort(F.concat(*[match_spans(text, k, *form) for k, form in KNOWN_FORMS.items()]))


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled samples ``value, random``: values of known secrets, and ordinary long words.

    The documents they come from are chosen by hash, up to the numbers above,
    so the sample does not grow with the corpus.
    """
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    n = max(docs.count(), 1)

    def some(documents: int) -> DataFrame:
        share = int(min(1.0, documents / n) * (1 << 20))
        return texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share)

    secrets = F.concat(
        *[F.regexp_extract_all(F.col("text"), F.lit(p), F.lit(group)) for p, group, _ in KNOWN_FORMS.values()]
    )
    secrets = F.filter(secrets, lambda v: F.length(v) >= 20)
    words = F.regexp_extract_all(F.col("text"), F.lit(ORDINARY), F.lit(0))
    return (
        some(DOCUMENTS_FOR_SECRETS)
        .select(F.explode(secrets).alias("value"), F.lit(True).alias("random"))
        .union(some(DOCUMENTS_FOR_WORDS).select(F.explode(words).alias("value"), F.lit(False).alias("random")))
    )


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of each pair of neighbouring characters.

    Only the counts per label and pair reach the driver: at most two for each
    of the ``SPAN * SPAN`` pairs.  After a character with few samples, a model
    falls back on how common each character is overall.  Without samples of random
    strings, all characters count as equally likely in them; without ordinary
    samples every ratio is 0 and nothing is reported.
    """
    pairs = F.regexp_extract_all("value", F.lit("(?s)(?=(..))"), F.lit(1))
    rows = (
        samples.where(F.length("value") > 1)
        .select("random", F.explode(pairs).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .where(F.col("pair").rlike(r"^[+-z]{2}$"))
        .collect()
    )
    logs = {}
    for label in (True, False):
        counts = [[0] * SPAN for _ in range(SPAN)]
        for row in rows:
            if row["random"] == label:
                first, second = (ord(c) - FIRST for c in row["pair"])
                counts[first][second] += row["count"]
        single = [sum(line[c] for line in counts) + 0.5 for c in range(SPAN)]
        usual = [n / sum(single) for n in single]
        logs[label] = [
            math.log((n + WEIGHT_OF_SINGLES * p) / (sum(line) + WEIGHT_OF_SINGLES))
            for line in counts
            for n, p in zip(line, usual)
        ]
    if all(row["random"] for row in rows):
        return [0.0] * (SPAN * SPAN)
    return [a - b for a, b in zip(logs[True], logs[False])]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of neighbouring characters."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")

    def step(state: Column, c: Column) -> Column:
        code = F.ascii(c) - FIRST
        gain = F.when(state["last"] >= 0, F.get(table, state["last"] * SPAN + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.split(value, ""), start, step, lambda s: s["sum"]) / (F.length(value) - 1)


def random_spans(text: Column, known: Column, ratios: list[float], least: float = 0.5) -> Column:
    """Spans of long strings that the models call random and no known span touches."""
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    likely = F.zip_with(
        match_spans(text, RANDOM, CANDIDATE, 0, 20),
        values,
        lambda s, v: F.struct(s.alias("span"), (randomness(v, ratios) >= least).alias("random")),
    )
    candidates = F.transform(F.filter(likely, lambda c: c["random"]), lambda c: c["span"])

    def untouched(spans: Column) -> Column:
        # candidates do not overlap each other, so only the next span can begin inside one
        reach = running(F.transform(spans, lambda s: F.when(s["kind"] == RANDOM, 0).otherwise(s["end"])), F.greatest)
        onward = F.slice(spans, F.lit(2), F.size(spans))
        near = F.zip_with(F.zip_with(spans, reach, _pair), onward, _pair)
        free = F.filter(
            near,
            lambda n: (n["one"]["one"]["kind"] == RANDOM)
            & (n["one"]["two"] <= n["one"]["one"]["start"])
            & (n["two"].isNull() | (n["two"]["start"] >= n["one"]["one"]["end"])),
        )
        return F.transform(free, lambda n: n["one"]["one"])

    found = with_value(F.array_sort(F.concat(known, candidates)), untouched)
    return F.when(text.rlike(CANDIDATE), found).otherwise(F.slice(known, F.lit(1), F.lit(0)))


def _pair(one: Column, two: Column) -> Column:
    return F.struct(one.alias("one"), two.alias("two"))


def scan_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Adds ``known_spans`` and ``secret_spans`` (the known ones and the random strings).

    Both are arrays of ``struct<start, rank, kind, end>`` sorted by start and
    kind, in code points.  A missing or empty text has none.  Columns of these
    names are replaced; all others are kept.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    known = docs.withColumn("known_spans", known_spans(text))
    extra = random_spans(text, F.col("known_spans"), ratios)
    return known.withColumn("secret_spans", F.array_sort(F.concat("known_spans", extra)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each run of touching or overlapping spans replaced by ``mark``.

    ``spans`` are sorted by start.
    """

    def kept(ordered: Column) -> Column:
        """Where the text between two runs starts and ends."""
        reach = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        gaps = F.zip_with(ordered, reach, lambda s, r: F.struct(r.alias("start"), s["start"].alias("end")))
        return F.filter(gaps, lambda g: (g["end"] > g["start"]) | (g["start"] == 0))

    def cut(block: Column) -> Column:
        # finding a place takes a walk from the start of the text, so a block is cut out first
        first = F.get(block, F.lit(0))["start"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        return with_value(
            part,
            lambda p: F.array_join(
                F.transform(block, lambda g: F.concat(F.substring(p, g["start"] - first + 1, g["end"] - g["start"]), F.lit(mark))), ""
            ),
        )

    pieces = with_value(with_value(spans, kept), lambda gaps: F.transform(in_blocks(gaps), cut))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)
