"""Panels from delimited files, parallel reads of the panel table, and stored models."""

from __future__ import annotations

import csv

import pytest

from conftest import rows_of, same_multiset
from panelkit.plans import loading, studies
from panelkit.sources import tables as src
from panelkit.vocabulary import REGRESSION_FEATURES, SPENDING_FILE_COLUMNS


def write(path, header, rows) -> None:
    """A file as a download has it: NULL as an empty field, everything else in quotes."""
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
        out.writerow(header)
        out.writerows(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panel_from_files_equals_the_panel_from_tables(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    headers = ["Series Name", "2023 [YR2023]", "Country Name"]
    rows = src.indicator_rows(spark, folder).orderBy("extract_id", "line_no").select("series_name", "yr2023", "country_name")
    rows, names = rows_of(rows), list(SPENDING_FILE_COLUMNS)
    (tmp_path / "indicators").mkdir()
    third = len(rows) // 3 + 1
    for k in range(3):
        part = rows[k * third : (k + 1) * third]
        turn = headers[k:] + headers[:k], [r[k:] + r[:k] for r in part]
        write(tmp_path / "indicators" / f"download-{k}.csv", *turn)
    spending = src.spending_wide(spark, folder).select(*SPENDING_FILE_COLUMNS.values())
    write(tmp_path / "spending.csv", names[::-1], [r[::-1] for r in rows_of(spending)])
    panel = loading.load_panel_from_files(
        spark,
        str(tmp_path / "spending.csv"),
        str(tmp_path / "indicators"),
        src.name_aliases(spark, folder),
        src.excluded_entities(spark, folder),
        export_path=str(tmp_path / "out"),
        url="jdbc:derby:memory:fromfiles;create=true",
    )
    assert same_multiset(rows_of(panel), rows_of(loading.panel_of(spark, folder)))


def test_the_stored_model_predicts_the_new_panel(spark, small):
    terms = dict(rows_of(studies.baseline_regression_terms(spark, small)))
    panel = loading.columns.conform_schema(loading.panel_of(spark, small), studies.PANEL_TABLE_SCHEMA)
    want = []
    for row in panel.collect():
        features = [row[f] for f in REGRESSION_FEATURES]
        value = None
        if None not in features:
            value = terms["intercept"] + sum(terms[f] * v for f, v in zip(REGRESSION_FEATURES, features))
        want.append((row.country, row.per_capita_military, value))
    assert any(w[2] is None for w in want)
    assert same_multiset(rows_of(studies.predicted_new_panel(spark, small)), want, digits=5)
