"""The two studies' reports, checked against numbers worked out without the modelling library."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from conftest import rows_of
from panelkit.plans import studies
from panelkit.vocabulary import BAND_SOURCE, CLASSIFICATION_FEATURES, REGRESSION_FEATURES, REGRESSION_TARGET


def elastic_net(x: np.ndarray, y: np.ndarray, penalty: float, mix: float) -> np.ndarray:
    """Intercept and coefficients by coordinate descent on scaled features and target."""
    sx, sy = x.std(0, ddof=1), y.std(ddof=1)
    z, t = (x - x.mean(0)) / sx, (y - y.mean()) / sy
    weights, gram, start = np.zeros(x.shape[1]), z.T @ z / len(z), z.T @ t / len(z)
    lam = penalty / sy
    for _ in range(2_000):
        for j in range(len(weights)):
            pull = start[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(pull) * max(abs(pull) - lam * mix, 0) / (gram[j, j] + lam * (1 - mix))
    slopes = weights * sy / sx
    return np.append(y.mean() - slopes @ x.mean(0), slopes)


def objective(slopes: np.ndarray, x: np.ndarray, y: np.ndarray, penalty: float, mix: float) -> float:
    """What the elastic net minimises, with the best intercept for these slopes."""
    sx, sy = x.std(0, ddof=1), y.std(ddof=1)
    weights, errors = slopes * sx / sy, (y - x @ slopes) / sy
    sizes = mix * np.abs(weights).sum() + (1 - mix) * (weights**2).sum() / 2
    return errors.var() / 2 + penalty / sy * sizes


def rmse(model: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    return float(np.sqrt(np.mean((model[0] + x @ model[1:] - y) ** 2)))


@pytest.fixture(scope="module")
def regression_rows(spark, medium):
    prepared = studies.prepared_panel(spark, medium, banded=False)
    found = rows_of(prepared.select("split", "fold", REGRESSION_TARGET, *REGRESSION_FEATURES))
    train = np.array([r[1:] for r in found if r[0] == "train"], float)
    test = np.array([r[2:] for r in found if r[0] == "test"], float)
    return prepared, train, test


def test_regression_study_finds_the_elastic_net_minimum(spark, regression_rows):
    prepared, train, test = regression_rows
    fold, y, x = train[:, 0], train[:, 1], train[:, 2:]
    want = {}
    for penalty, mix in product([0.01, 0.1, 0.5], [0.0, 0.5, 1.0]):
        errors = [
            rmse(elastic_net(x[fold != k], y[fold != k], penalty, mix), x[fold == k], y[fold == k]) for k in range(3)
        ]
        want[penalty, mix] = np.mean(errors)
    study = studies.run_regression(prepared)
    found = rows_of(studies._regression_search_frame(spark, study))
    assert len(found) == 18 and sum(r[4] for r in found) == 1
    for penalty, mix, _, error, best in found:
        assert error == pytest.approx(want[penalty, mix], rel=0.01)
        assert not best or error == min(r[3] for r in found)
    chosen = next(r for r in found if r[4])

    report = {(r.section, r.name): r for r in studies.regression_summary(spark, study).collect()}
    exact = elastic_net(x, y, *chosen[:2])
    assert report["metric", "tuned"].value == pytest.approx(rmse(exact, test[:, 1:], test[:, 0]), rel=0.01)
    plain = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    assert report["metric", "baseline"].value == pytest.approx(rmse(plain, test[:, 1:], test[:, 0]), rel=1e-6)
    assert [report["param", p].text for p in ("regParam", "elasticNetParam", "maxIter")] == [str(v) for v in chosen[:3]]
    ranked = sorted((r for (section, _), r in report.items() if section == "coefficient"), key=lambda r: r.position)
    assert [r.value for r in ranked] == sorted((r.value for r in ranked), reverse=True)
    # fits stop after a set number of steps, so related features can share their weight in other ways
    slopes = np.array([report["coefficient", name].value for name in REGRESSION_FEATURES])
    assert objective(slopes, x, y, *chosen[:2]) == pytest.approx(objective(exact[1:], x, y, *chosen[:2]), rel=0.01)


@pytest.fixture(scope="module")
def forest_study(spark, small):
    return studies.run_forest(studies.prepared_panel(spark, small))


def hits(predictions, label: str, predicted: str) -> float:
    found = rows_of(predictions.select(label, predicted))
    return sum(a == b for a, b in found) / len(found)


def test_ablation_has_one_row_for_each_feature(spark, forest_study):
    found = {r.feature: r for r in studies.ablation(spark, forest_study).collect()}
    assert sorted(found) == sorted(CLASSIFICATION_FEATURES)
    assert len({r.accuracy_all for r in found.values()}) == 1
    values = np.array(rows_of(forest_study.prepared.select(BAND_SOURCE, *CLASSIFICATION_FEATURES)), float)
    for name, related in zip(CLASSIFICATION_FEATURES, np.corrcoef(values.T)[0, 1:]):
        assert found[name].correlation == pytest.approx(related, abs=1e-9)
        assert 0 <= found[name].accuracy_without <= 1


def test_incomplete_rows_are_loaded_but_not_modelled(spark):
    columns = [f.name for f in studies.PANEL_TABLE_SCHEMA]
    full = dict.fromkeys(columns[1:], 1.5)
    rows = [("a", *full.values()), ("b", *(full | {"exports_percent_gdp": None}).values()), ("c", *full.values())]
    prepared = studies.prepare(spark.createDataFrame(rows, studies.PANEL_TABLE_SCHEMA), complete_only=True)
    assert sorted(r.country for r in prepared.collect()) == ["a", "c"]
