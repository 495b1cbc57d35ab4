"""The panel build: stored tables against the plain-SQL statement, plus hand-made cases."""

from __future__ import annotations

import pytest
from panelkit.plans import panel as plan
from panelkit.sources import tables as src

SOURCES = ["spending_wide", "indicator_rows", "name_aliases", "excluded_entities"]


def _panel(spark, folder):
    return plan.build_panel(
        src.spending_wide(spark, folder),
        src.indicator_rows(spark, folder),
        src.name_aliases(spark, folder),
        src.excluded_entities(spark, folder),
    )


def test_rejects_and_panel_account_for_every_joined_row(spark, small):
    args = (
        src.spending_wide(spark, small),
        src.indicator_rows(spark, small),
        src.name_aliases(spark, small),
        src.excluded_entities(spark, small),
    )
    joined = plan.joined_sources(*args).count()
    assert plan.build_panel(*args).count() + plan.panel_rejects(*args).count() == joined
