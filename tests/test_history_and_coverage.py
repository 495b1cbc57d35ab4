"""Rule checks, coverage, vintages, spending history and feature significance against plain loops."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of, same_multiset
from panelkit.operators.names import follow_rules
from panelkit.plans import loading, studies
from panelkit.plans.panel import build_panel, panel_vintages
from panelkit.session import materialize
from panelkit.sources import tables as src
from panelkit.vocabulary import KEPT_SERIES, MEASURE_COLUMNS, POVERTY_SERIES, REGRESSION_FEATURES, REGRESSION_TARGET, SPENDING_SHEETS

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
GAPS = {None, "..", "...", "0", "1"}
SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def walk(rules: dict, name: str) -> tuple:
    steps, seen = 1, set()
    while name in rules:
        if name in seen:
            return None, None
        seen.add(name)
        name, steps = rules[name], steps + 1
    return name, steps


def test_rules_are_followed_to_their_end(spark):
    rules = {f"n{k}": f"n{k + 1}" for k in range(37)}
    rules |= {"a": "b", "b": "c", "c": "a", "into": "b", "self": "self", "x": "y", "Y": "z"}
    got = follow_rules(spark.createDataFrame(list(rules.items()), "variant string, canonical string"))
    assert same_multiset(rows_of(got), [(v, c, *walk(rules, c)) for v, c in rules.items()])


def test_no_rules_lead_nowhere(spark):
    assert follow_rules(spark.createDataFrame([], "variant string, canonical string")).isEmpty()


@SCALES
def test_checked_aliases_equal_a_plain_lookup(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rules = dict(rows_of(src.name_aliases(spark, folder).select("variant", "canonical")))
    names = {r[0] for r in rows_of(src.indicator_rows(spark, folder).select("country_name"))} - {None}
    countries = {r[0] for r in rows_of(src.spending_wide(spark, folder).select("country"))}
    excluded = {r[0] for r in rows_of(src.excluded_entities(spark, folder).select("entity"))}
    want = []
    for variant, canonical in rules.items():
        final, steps = walk(rules, canonical)
        matching = sum(rules.get(n, n) == canonical for n in names)
        flags = canonical in countries, final in countries, canonical in excluded
        want.append((variant, canonical, variant in names, final, steps, matching, *flags))
    assert same_multiset(rows_of(loading.checked_aliases(spark, folder)), want)


def plain_panel(spending, rules, excluded, known):
    """Joined text rows: country, the five spending cells, the ten series cells."""
    by_name = defaultdict(list)
    for name, cells in known.items():
        if rules.get(name, name) not in excluded:
            by_name[rules.get(name, name)].append(cells)
    series = [name for name, _, _ in (*KEPT_SERIES, POVERTY_SERIES)]
    return [
        (*row, *[cells.get(s) for s in series])
        for row in spending
        if row[0] not in excluded
        for cells in by_name.get(row[0], [{}])
    ]


def sources(spark, folder):
    spending = rows_of(src.spending_wide(spark, folder).select("country", *[w for _, w, _ in SPENDING_SHEETS]))
    rules = dict(rows_of(src.name_aliases(spark, folder).select("variant", "canonical")))
    excluded = {r[0] for r in rows_of(src.excluded_entities(spark, folder).select("entity"))}
    columns = ["extract_id", "line_no", "extracted_at", "country_name", "series_name", "yr2023"]
    return spending, rules, excluded, rows_of(src.indicator_rows(spark, folder).select(columns))


@SCALES
def test_coverage_equals_a_plain_count(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    spending, rules, excluded, lines = sources(spark, folder)
    known = defaultdict(dict)
    for _, _, _, country, series, value in sorted(lines, key=lambda r: (r[0], r[1])):
        if country is not None:
            cells = known[country]
            if value is not None:
                cells.setdefault(series, value)
    joined = plain_panel(spending, rules, excluded, known)
    want = []
    for k, measure in enumerate([*MEASURE_COLUMNS, "poverty"], 1):
        others = [[c for at, c in enumerate(row[:15]) if at != k] for row in joined]
        missing = [row[k] in GAPS for row in joined]
        full = [not GAPS & set(row[:15]) and not gap for row, gap in zip(joined, missing)]
        want.append((measure, sum(missing), sum(full), sum(not GAPS & set(cells) for cells in others)))
    got = rows_of(loading.measure_coverage(spark, folder))
    assert same_multiset(got, want)
    assert {r[2] for r in got if r[0] != "poverty"} == {loading.panel_of(spark, folder).count()}


@SCALES
def test_vintages_equal_panels_of_the_downloads_known_by_then(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    spending, rules, excluded, lines = sources(spark, folder)
    times = {}
    for extract, _, time, *_ in lines:
        times[extract] = min(times.get(extract, time), time)
    lines.sort(key=lambda r: (times[r[0]], r[0], -r[1]))  # what comes later counts
    want = []
    for month in {date(t.year, t.month, 1) for t in times.values()}:
        known = defaultdict(dict)
        for extract, _, _, country, series, value in lines:
            if country is not None and value is not None and times[extract].date().replace(day=1) <= month:
                known[country][series] = value
        for row in plain_panel(spending, rules, excluded, known):
            if not GAPS & set(row[:15]):
                want.append((month, row[0], *map(number, row[1:15])))
    assert want
    assert same_multiset(rows_of(loading.panel_vintages(spark, folder)), want)


def test_one_vintage_can_be_read_alone(spark, small, scratch_dir):
    spark.conf.set("panelkit.output.dir", scratch_dir)
    try:
        every = loading.panel_vintages(spark, small)
        month, rows = every.groupBy("month").count().orderBy("month").first()
    finally:
        spark.conf.unset("panelkit.output.dir")
    assert spark.read.parquet(f"{scratch_dir}/panel-vintages/vintages/month={month}").count() == rows


def test_a_single_download_month_gives_the_plain_panel(spark, small):
    rows = src.indicator_rows(spark, small).where("yr2023 IS NOT NULL")
    once = materialize(rows.dropDuplicates(["country_name", "series_name"]).withColumn("extracted_at", F.lit(datetime(2024, 5, 2))))
    others = src.spending_wide(spark, small), once, src.name_aliases(spark, small), src.excluded_entities(spark, small)
    vintages = panel_vintages(*others)
    assert same_multiset(rows_of(vintages.drop("month")), rows_of(build_panel(*others)))


def history(lines) -> list[tuple]:
    found, heads = {}, {}
    order = [s for s, _, _ in SPENDING_SHEETS]
    for book, sheet, at, cells in sorted(lines, key=lambda r: r[:3]):
        if sheet not in order:
            continue
        if (book, sheet) not in heads:
            if "Country" in cells:
                years = heads[book, sheet] = {}
                for k, text in enumerate(cells[1:], 1):
                    if text and re.fullmatch("[0-9]{4}", text):
                        years.setdefault(int(text), k)
            continue
        for year, k in heads[book, sheet].items():
            if cells and cells[0] is not None and k < len(cells) and cells[k] is not None:
                found.setdefault((book, cells[0], year), {}).setdefault(sheet, cells[k])
    values = {key: [None if own.get(s) in GAPS else number(own[s]) for s in order] for key, own in found.items()}
    out = []
    for (book, country, year), own in values.items():
        before = values.get((book, country, year - 1), [None])[0]
        out.append((book, country, year, *own, own[0] / before if own[0] is not None and before else None))
    return out


def test_significance_equals_least_squares(spark, medium):
    prepared = studies.prepared_panel(spark, medium, banded=False).where("split = 'train'")
    values = np.array(rows_of(prepared.select(REGRESSION_TARGET, *REGRESSION_FEATURES)), float)
    y, x = values[:, 0], np.column_stack([np.ones(len(values)), values[:, 1:]])
    slopes, squares, *_ = np.linalg.lstsq(x, y, rcond=None)
    scaled = x / np.abs(x).max(0)
    spread = np.diag(np.linalg.inv(scaled.T @ scaled)) / np.abs(x).max(0) ** 2
    errors = np.sqrt(squares[0] / (len(x) - 8) * spread)
    got = {r.feature: r for r in studies.significant_features(spark, medium).collect()}
    order = sorted(range(1, 8), key=lambda k: -abs(slopes[k] / errors[k]))
    for k, name in enumerate(REGRESSION_FEATURES, 1):
        others = np.delete(x, k, 1)
        left = x[:, k] - others @ np.linalg.lstsq(others, x[:, k], rcond=None)[0]
        inflation = ((x[:, k] - x[:, k].mean()) ** 2).sum() / (left**2).sum()
        standardized = slopes[k] * x[:, k].std() / y.std()
        want = (order.index(k) + 1, slopes[k], errors[k], slopes[k] / errors[k], standardized, inflation)
        assert tuple(got[name])[1:] == pytest.approx(want, rel=1e-6)
