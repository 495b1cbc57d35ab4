"""Build the one-row-per-territory panel from the two raw sources.

Flow (each step a DataFrame transform, all lazy until a sink runs):

  indicator rows -> pivot series -> map aliases -> drop excluded --.
                                                                   +-> left join
  spending text  -> panel column names -> drop excluded -----------'
      -> drop poverty -> drop placeholder rows -> cast to double

Aliases apply only to the indicator side and before exclusions; the pivot
runs on the raw database spelling, so two variants of one territory become two
indicator rows and multiply the spending row they both match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import col
from panelkit.operators.clean import drop_placeholder_rows, exclude_entities, map_aliases
from panelkit.operators.columns import cast_measures, drop_columns, rename_columns
from panelkit.operators.quality import missing_cell_costs, reject_reasons
from panelkit.operators.reshape import left_enrich, pivot_series
from panelkit.operators.revisions import known_by_month
from panelkit.vocabulary import (
    KEPT_SERIES,
    KEY,
    MEASURE_COLUMNS,
    PANEL_COLUMNS,
    PLACEHOLDERS,
    POVERTY_SERIES,
    WIDE_TO_PANEL,
)

INDICATOR_ORDER = ["extract_id", "line_no"]


def indicator_side(
    rows: DataFrame,
    aliases: DataFrame,
    excluded: DataFrame,
    series: Sequence[tuple[str, str, str]] = (*KEPT_SERIES, POVERTY_SERIES),
    order_by: Sequence[str] = INDICATOR_ORDER,
) -> DataFrame:
    """Indicator extracts to one row per territory name, names cleaned.

    Each cell is the first non-NULL value of the series in the order of the
    ``order_by`` columns.  Series outside ``series`` (misspelt names included) are
    ignored.  Only the columns this needs are read from the extracts.
    """
    columns = {name: out for name, _, out in series}
    wide = pivot_series(
        rows.select("country_name", "series_name", "yr2023", *order_by),
        key="country_name",
        series="series_name",
        value="yr2023",
        columns=columns,
        order_by=order_by,
    ).withColumnRenamed("country_name", KEY)
    return exclude_entities(map_aliases(wide, KEY, aliases), KEY, excluded)


def spending_side(spending: DataFrame, excluded: DataFrame) -> DataFrame:
    """Wide spending text with panel column names, excluded territories dropped."""
    renamed = rename_columns(spending, WIDE_TO_PANEL)
    return exclude_entities(renamed, KEY, excluded)


def joined_sources(
    spending: DataFrame,
    rows: DataFrame,
    aliases: DataFrame,
    excluded: DataFrame,
    order_by: Sequence[str] = INDICATOR_ORDER,
) -> DataFrame:
    """Spending rows left-joined to indicator rows, poverty dropped, still text.

    The poverty column is dropped right after the join; Catalyst then prunes
    its aggregate from the pivot, so it costs nothing to compute.
    """
    indicators = indicator_side(rows, aliases, excluded, order_by=order_by)
    joined = left_enrich(spending_side(spending, excluded), indicators, KEY)
    return drop_columns(joined, [POVERTY_SERIES[2]]).select(*PANEL_COLUMNS)


def measure_coverage(spending: DataFrame, rows: DataFrame, aliases: DataFrame, excluded: DataFrame) -> DataFrame:
    """Territories that each panel measure costs by its gaps, and that poverty would cost."""
    joined = left_enrich(spending_side(spending, excluded), indicator_side(rows, aliases, excluded), KEY)
    measures = {m: m for m in MEASURE_COLUMNS} | {POVERTY_SERIES[2]: "poverty"}
    return missing_cell_costs(joined, PANEL_COLUMNS, measures, PLACEHOLDERS)


def panel_vintages(spending: DataFrame, rows: DataFrame, aliases: DataFrame, excluded: DataFrame) -> DataFrame:
    """The typed panel as it stood at the end of each month with a download: ``month`` and the panel's columns.

    A cell holds the newest value known by then, so a revision counts from the
    month it arrives, and a placeholder that arrives later can remove a territory.
    """
    series = {name: out for name, _, out in KEPT_SERIES}
    known = known_by_month(rows, "country_name", series).withColumnRenamed("country_name", KEY)
    named = exclude_entities(map_aliases(known, KEY, aliases), KEY, excluded)
    # only complete rows are repeated for the months they stay as they are
    panel = typed_panel(left_enrich(spending_side(spending, excluded), named, KEY))
    return panel.select(F.explode("months").alias("month"), *PANEL_COLUMNS)


def build_panel(
    spending: DataFrame,
    rows: DataFrame,
    aliases: DataFrame,
    excluded: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDERS,
    strict: bool = False,
) -> DataFrame:
    """The typed panel: territories with complete, valid figures in both sources.

    A joined row is kept only if none of its 15 cells is NULL or exactly a
    placeholder, so the left join acts as an inner join on the result.  The
    14 measures are then cast to double.
    """
    joined = joined_sources(spending, rows, aliases, excluded)
    return typed_panel(joined, placeholders, strict)


def typed_panel(
    joined: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS, strict: bool = False
) -> DataFrame:
    """Joined text rows to the typed panel: placeholder filter, then cast."""
    kept = drop_placeholder_rows(joined, placeholders, PANEL_COLUMNS)
    return cast_measures(kept, MEASURE_COLUMNS, strict=strict)


def panel_rejects(
    spending: DataFrame,
    rows: DataFrame,
    aliases: DataFrame,
    excluded: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Joined rows the placeholder filter drops: (country, column, raw).

    ``column`` is the first NULL or placeholder cell in panel column order.
    Together with the panel's rows these account for every joined row.
    """
    joined = joined_sources(spending, rows, aliases, excluded)
    return reject_reasons(joined, PANEL_COLUMNS, KEY, placeholders)


def unmatched_entities(
    spending: DataFrame, rows: DataFrame, aliases: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Spending territories no cleaned indicator name matches: (country, spending_rows)."""
    from panelkit.operators.clean import standardize_names

    names = standardize_names(rows.select(col("country_name")), "country_name", aliases, excluded)
    indicator_names = names.select(F.col("country_name").alias(KEY)).distinct()
    kept = exclude_entities(spending.select(KEY), KEY, excluded)
    counts = kept.groupBy(KEY).agg(F.count(F.lit(1)).alias("spending_rows"))
    return counts.join(indicator_names, KEY, "left_anti")
