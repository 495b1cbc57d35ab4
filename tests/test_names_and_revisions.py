"""Name suggestions, revisions, panel changes and regional totals against plain loops."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from conftest import rows_of, same_multiset
from panelkit.operators.names import contained_names
from panelkit.plans import loading
from panelkit.sources import tables as src
from panelkit.vocabulary import KEPT_SERIES

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def words(name: str) -> frozenset:
    return frozenset(w.lower() for w in re.findall(r"[^\W_]+", name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggested_aliases_pair_every_contained_name(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    spending = {r[0] for r in rows_of(src.spending_wide(spark, folder).select("country"))}
    names = {r[0] for r in rows_of(loading.standardized_indicator_names(spark, folder)) if r[1] not in spending}
    unmatched = [r[0] for r in rows_of(loading.spending_without_indicators(spark, folder).select("country"))]
    want = [
        (v, c, len(words(v) ^ words(c)))
        for v in names
        for c in unmatched
        if words(v) and words(c) and (words(v) <= words(c) or words(c) <= words(v))
    ]
    assert same_multiset(rows_of(loading.suggested_aliases(spark, folder)), want)


def test_contained_names_ignore_order_case_and_repeats(spark):
    variants = spark.createDataFrame([("Norland, Republic of",), ("NORLAND",), ("---",), ("Nörland",)], "name string")
    canonicals = spark.createDataFrame([("Republic of Norland",), ("norland norland",), ("",), ("Sudland",)], "name string")
    assert same_multiset(
        rows_of(contained_names(variants, canonicals)),
        [
            ("Norland, Republic of", "Republic of Norland", 0),
            ("Norland, Republic of", "norland norland", 2),
            ("NORLAND", "Republic of Norland", 2),
            ("NORLAND", "norland norland", 0),
        ],
    )


def revisions(rows, kept) -> list[tuple]:
    times, values = {}, defaultdict(dict)
    for extract, line, time, country, series, value in sorted(rows, key=lambda r: (r[0], r[1])):
        times[extract] = min(times.get(extract, time), time)
        if country is not None and series is not None:
            own = values[country, series]
            if value is not None:
                own.setdefault(extract, value)
    out = []
    for (country, series), own in values.items():
        ordered = [own[e] for e in sorted(own, key=lambda e: (times[e], e))]
        changes = sum(a != b for a, b in zip(ordered, ordered[1:]))
        out.append((country, series, changes, min(own) if own and series in kept else None))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revisions_equal_a_plain_count(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    columns = ["extract_id", "line_no", "extracted_at", "country_name", "series_name", "yr2023"]
    rows = rows_of(src.indicator_rows(spark, folder).select(columns))
    kept = {name for name, _, _ in KEPT_SERIES}
    assert same_multiset(rows_of(loading.revised_values(spark, folder)), revisions(rows, kept))


def trend(rows) -> list[tuple]:
    books, out = defaultdict(list), {}
    for book, sheet, at, cells in rows:
        if sheet == "Constant (2023) US$":
            books[book].append((at, cells))
    for lines in books.values():
        lines.sort()
        head = next(k for k, (_, cells) in enumerate(lines) if "Country" in cells)
        years = {}
        for k, text in enumerate(lines[head][1]):
            if text and re.fullmatch("[0-9]{4}", text):
                years.setdefault(int(text), k)
        region = None
        for _, cells in lines[head + 1 :]:
            if not cells or cells[0] is None:
                continue
            if all(c is None for c in cells[1:]):
                region = cells[0]
                continue
            for year, k in years.items():
                values = out.setdefault((region, year), [0, []])
                values[0] += 1
                text = cells[k] if k < len(cells) else None
                if text is not None and NUMBER.fullmatch(text) and text not in ("0", "1"):
                    values[1].append(float(text))
    return [(*k, n, len(v), sum(v) if v else None) for k, (n, v) in out.items()]
