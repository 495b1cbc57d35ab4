"""Names the loading and modelling jobs agree on.

Everything here is plain data: the indicator series kept in the panel, the
spending sheets and their columns, the panel schema, the placeholder texts and
the feature lists of the two studies.  Jobs take these as default arguments,
so a caller with a different source can pass its own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Development-indicator series kept in the panel, as
# (series name as the database spells it, series code, panel column).
KEPT_SERIES = [
    ("Exports of goods & services, % of GDP", "TDI.EXP.GS", "exports_percent_gdp"),
    ("GDP per head (constant 2015 US$)", "TDI.GDP.K15", "gdp_per_capita_2015_usd"),
    ("GDP per head (current US$)", "TDI.GDP.CUR", "gdp_per_capita_current_usd"),
    ("Gross capital formation, % of GDP", "TDI.GCF.GDP", "gcf_percent_gdp"),
    ("Life expectancy at birth, women (years)", "TDI.LEX.FE", "life_expectancy_female"),
    ("Life expectancy at birth, men (years)", "TDI.LEX.MA", "life_expectancy_male"),
    ("Life expectancy at birth, all (years)", "TDI.LEX.TO", "life_expectancy_total"),
    ("Net migration (persons)", "TDI.MIG.NET", "net_migration"),
    ("Trade, % of GDP", "TDI.TRD.GDP", "trade_percent_gdp"),
]

# The poverty series is pivoted like the others and then dropped before the
# placeholder filter, so its gaps cost no panel rows.
POVERTY_SERIES = (
    "Poverty headcount ratio, multidimensional (% of population)",
    "TDI.POV.MD",
    "poverty_headcount_percent",
)

# Spending workbook sheets, as (sheet name, wide text column, panel column).
SPENDING_SHEETS = [
    ("Constant (2023) US$", "constant_2023_usd", "constant_2023_usd_military"),
    ("Current US$", "current_usd", "current_usd_military"),
    ("Share of GDP", "share_of_gdp", "share_gdp_military"),
    ("Per capita", "per_capita", "per_capita_military"),
    ("Share of Govt. spending", "share_of_govt_spending", "share_govt_spend_military"),
]

SHEET_NAMES = [s for s, _, _ in SPENDING_SHEETS]
SHEET_TO_WIDE = {s: w for s, w, _ in SPENDING_SHEETS}
WIDE_MEASURES = [w for _, w, _ in SPENDING_SHEETS]
WIDE_TO_PANEL = {w: p for _, w, p in SPENDING_SHEETS}

# Headers of the sources as downloaded to delimited files, and what the jobs call them.
SPENDING_FILE_COLUMNS = {"Country": "country"} | SHEET_TO_WIDE
INDICATOR_FILE_COLUMNS = {
    "Country Name": "country_name",
    "Series Name": "series_name",
    "2023 [YR2023]": "yr2023",
}

# The cell text that marks a sheet's header row.
HEADER_MARKER = "Country"

# Texts that stand for "no value" in both sources; compared exactly.
PLACEHOLDERS = ["..", "...", "0", "1"]

# Texts the indicator database writes for a missing value.
MISSING_VALUE_TEXTS = ["..", "..."]

# The aggregate row every indicator download repeats.
ALL_TERRITORIES = "All Territories"

KEY = "country"
SPENDING_COLUMNS = [p for _, _, p in SPENDING_SHEETS]
SERIES_COLUMNS = [c for _, _, c in KEPT_SERIES]
MEASURE_COLUMNS = SPENDING_COLUMNS + SERIES_COLUMNS
PANEL_COLUMNS = [KEY] + MEASURE_COLUMNS

# The typed panel as the modelling jobs read it: 14 doubles after loading.
PANEL_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in MEASURE_COLUMNS]
)

# The panel as the relational table stores it: bounded text and 32-bit floats.
PANEL_TABLE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType(), True)]
    + [T.StructField(c, T.FloatType(), True) for c in MEASURE_COLUMNS]
)
PANEL_TABLE_COLUMN_TYPES = ", ".join(
    [f"{KEY} VARCHAR(100)"] + [f"{c} FLOAT" for c in MEASURE_COLUMNS]
)

# Regression study: target and its seven features, in vector order.
REGRESSION_TARGET = "per_capita_military"
REGRESSION_FEATURES = [
    "share_gdp_military",
    "share_govt_spend_military",
    "gdp_per_capita_current_usd",
    "gcf_percent_gdp",
    "life_expectancy_total",
    "net_migration",
    "trade_percent_gdp",
]

# Classification study: the band of BAND_SOURCE is the label, so that column
# is left out of the six features.
BAND_SOURCE = "share_gdp_military"
BAND_LABEL = "military_level"
BAND_PROBABILITIES = [0.33, 0.66]
BAND_NAMES = ["low", "medium", "high"]
CLASSIFICATION_FEATURES = [f for f in REGRESSION_FEATURES if f != BAND_SOURCE]

# Reproducible split: rows train when md5("42:" || key) mod 100 < 70, and
# training rows fall in fold md5("42:fold:" || key) mod 3.
SPLIT_SEED = 42
TRAIN_PERCENT = 70
NUM_FOLDS = 3

# Search grids of the two studies.
REGRESSION_GRID = {
    "regParam": [0.01, 0.1, 0.5],
    "elasticNetParam": [0.0, 0.5, 1.0],
    "maxIter": [10, 20],
}
FOREST_GRID = {
    "numTrees": [10, 20, 30],
    "maxDepth": [3, 5, 7],
    "maxBins": [20, 32],
    "impurity": ["gini", "entropy"],
}
FOREST_BASELINE = {"numTrees": 20, "maxDepth": 5, "seed": 42}
