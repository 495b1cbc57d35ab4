"""Model jobs: closed forms, planted relations and the properties of searches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from panelkit.models import bands, split
from panelkit.plans import studies
from panelkit.sources import tables as src
from panelkit.vocabulary import REGRESSION_FEATURES, REGRESSION_TARGET


def test_baseline_fit_matches_least_squares(spark, medium):
    panel = src.country_panel(spark, medium)
    prepared = studies.prepare(panel)
    train = prepared.where(F.col("split") == "train").select(REGRESSION_TARGET, *REGRESSION_FEATURES)
    data = np.array(rows_of(train), dtype=float)
    design = np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta, *_ = np.linalg.lstsq(design, data[:, 0], rcond=None)
    got = dict(rows_of(studies.baseline_regression_terms(spark, medium)))
    want = dict(zip(["intercept", *REGRESSION_FEATURES], beta))
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6 * max(1.0, abs(want["intercept"])))


def test_split_is_complete_disjoint_and_layout_free(spark, small):
    panel = src.country_panel(spark, small)
    a = sorted(rows_of(panel.select("country", split.split_label("country"))))
    b = sorted(rows_of(panel.repartition(7).select("country", split.split_label("country"))))
    assert a == b and len(a) == panel.count()
    sides = {}
    for name, side in a:
        sides.setdefault(name, set()).add(side)
    assert all(len(s) == 1 for s in sides.values())


def test_tied_cuts_and_values_on_cuts(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 2.0, None]], "v double")
    q = [r[1] for r in bands.exact_cuts(df, "v").collect()]
    assert q == [1.0, 1.0]
    out = bands.with_bands(df, "v", "band")
    assert sorted(rows_of(out), key=str) == sorted(
        [(1.0, "high"), (1.0, "high"), (1.0, "high"), (2.0, "high"), (None, None)], key=str
    )


def test_exact_cut_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=997), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for p in (0.01, 0.33, 0.5, 0.66, 1.0):
        ordered = np.sort(values)
        want = ordered[int(np.ceil(p * len(values) - 1e-9)) - 1]
        got = bands.exact_cuts(df, "v", [p]).first()["threshold"]
        assert got == want
