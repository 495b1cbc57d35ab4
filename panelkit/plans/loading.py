"""Loading jobs over a folder of raw tables.

Every function here takes ``(spark, folder)``: the session and the folder of
stored tables (``<folder>/<table>.parquet``).  Jobs that write output take
their destinations from session settings, so the same code runs locally and on
a cluster:

* ``panelkit.output.dir``: where text exports go (default: a fresh folder
  under ``spark.checkpoint.dir``);
* ``panelkit.jdbc.url`` and ``panelkit.jdbc.table``: the relational panel
  table (default: an in-memory Derby database private to the Spark process,
  table ``country_panel``);
* ``panelkit.jdbc.user`` and ``panelkit.jdbc.password``: who connects, apart
  from the address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import col
from panelkit.operators import clean, columns, quality, ranking, reshape
from panelkit.operators.names import contained_names, follow_rules
from panelkit.operators.quality import reject_reasons
from panelkit.operators.revisions import changed_measures, count_revisions
from panelkit.plans import panel as plan
from panelkit.session import materialize, run_folder
from panelkit.sources import jdbc
from panelkit.sources import tables as src
from panelkit.sources.csv import csv_scan, csv_sink
from panelkit.sources.downloads import LINE_ORDER, read_downloads
from panelkit.vocabulary import (
    INDICATOR_FILE_COLUMNS,
    KEPT_SERIES,
    KEY,
    MEASURE_COLUMNS,
    PANEL_COLUMNS,
    PANEL_SCHEMA,
    PANEL_TABLE_COLUMN_TYPES,
    PANEL_TABLE_SCHEMA,
    PLACEHOLDERS,
    REGRESSION_TARGET,
    SPENDING_FILE_COLUMNS,
    WIDE_MEASURES,
)

PANEL_TABLE_READ_SCHEMA = ", ".join(
    [f"{KEY} STRING"] + [f"{c} FLOAT" for c in MEASURE_COLUMNS]
)


# ---------------------------------------------------------------- destinations


def output_dir(spark: SparkSession, purpose: str) -> str:
    base = spark.conf.get("panelkit.output.dir", None)
    return f"{base.rstrip('/')}/{purpose}" if base else run_folder(spark, purpose)


def panel_table_target(spark: SparkSession) -> tuple[str, str]:
    url = spark.conf.get("panelkit.jdbc.url", None) or jdbc.DEFAULT_URL
    table = spark.conf.get("panelkit.jdbc.table", None) or "country_panel"
    return url, table


def panel_table_login(spark: SparkSession) -> dict[str, str]:
    """User and password for the panel table's database, as far as they are set."""
    found = {name: spark.conf.get(f"panelkit.jdbc.{name}", None) for name in ("user", "password")}
    return {name: value for name, value in found.items() if value}


def _sources(spark: SparkSession, folder: str):
    return (
        src.spending_wide(spark, folder),
        src.indicator_rows(spark, folder),
        src.name_aliases(spark, folder),
        src.excluded_entities(spark, folder),
    )


# ---------------------------------------------------------------- the panel


def panel_of(spark: SparkSession, folder: str) -> DataFrame:
    """The typed panel over the raw tables (lazy, nothing written)."""
    return plan.build_panel(*_sources(spark, folder))


def export_panel(panel: DataFrame, path: str) -> None:
    """Write the panel as CSV with a header, replacing an earlier export."""
    csv_sink(panel.select(*PANEL_COLUMNS), path, mode="overwrite")


def read_panel_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back, every column as text."""
    return csv_scan(spark, path, columns=PANEL_COLUMNS)


def write_panel_table(panel: DataFrame, url: str, table: str) -> None:
    """Replace the relational panel table: bounded-text key, 32-bit float measures.

    At most ``panelkit.jdbc.writers`` (default 16) connections insert at once,
    so a large cluster does not swamp the database.
    """
    writers = int(panel.sparkSession.conf.get("panelkit.jdbc.writers", "16"))
    login = panel_table_login(panel.sparkSession)
    jdbc.jdbc_sink(
        panel.select(*PANEL_COLUMNS), url, table, PANEL_TABLE_COLUMN_TYPES, login, num_partitions=writers
    )


def read_panel_table(
    spark: SparkSession, url: str, table: str, predicates: list[str] | None = None
) -> DataFrame:
    """Read the relational panel table with its declared schema, one task for each predicate."""
    return jdbc.jdbc_scan(
        spark, url, table, panel_table_login(spark), PANEL_TABLE_READ_SCHEMA, predicates=predicates
    )


def read_panel_in_parts(panel: DataFrame, url: str, table: str) -> DataFrame:
    """Read the panel table just loaded from ``panel`` over several connections.

    ``panelkit.jdbc.readers`` (default 16) ranges of names are read at once.  They
    are cut at some of the panel's names; which ones only decides how even the
    parts are.
    """
    spark = panel.sparkSession
    readers = int(spark.conf.get("panelkit.jdbc.readers", "16"))
    some = panel.select(KEY).distinct().orderBy(F.xxhash64(KEY)).limit(64 * readers)
    names = sorted(row[0] for row in some.collect())
    cuts = names[len(names) // readers :: max(1, len(names) // readers)][: readers - 1]
    return read_panel_table(spark, url, table, jdbc.text_ranges(KEY, cuts))


def load_panel(
    spark: SparkSession,
    folder: str,
    export_path: str | None = None,
    url: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build the panel from the stored tables and load it everywhere it goes.

    Running it again over the same destinations replaces the export, the
    rejects and the table; it never appends.  Returns the panel (doubles).
    """
    return load_joined(plan.joined_sources(*_sources(spark, folder)), export_path, url, table)


def load_joined(
    joined: DataFrame, export_path: str | None = None, url: str | None = None, table: str | None = None
) -> DataFrame:
    """Filter, type and load joined source rows; return the panel.

    The joined rows are checkpointed to the shared folder first, so the
    pivot and join run once for the panel, its rejects and both sinks, and a
    lost executor does not replay them.  Writes the CSV export and the
    rejected rows beside it, then replaces the database table.
    """
    spark = joined.sparkSession
    export_path = export_path or output_dir(spark, "panel")
    default_url, default_table = panel_table_target(spark)
    joined = materialize(joined)
    panel = plan.typed_panel(joined)
    export_panel(panel, f"{export_path}/panel")
    rejects = reject_reasons(joined, PANEL_COLUMNS, KEY, PLACEHOLDERS)
    csv_sink(rejects, f"{export_path}/rejects", mode="overwrite")
    write_panel_table(panel, url or default_url, table or default_table)
    return panel


def load_panel_from_files(
    spark: SparkSession,
    spending_files: str,
    indicator_files: str,
    aliases: DataFrame,
    excluded: DataFrame,
    export_path: str | None = None,
    url: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build and load the panel from delimited files as they were downloaded.

    ``spending_files`` and ``indicator_files`` are files or folders of files
    with a header line.  Where a territory's series has several values, the first in the
    files counts, the files taken in the order of their names.
    """
    spending = read_downloads(spark, spending_files, SPENDING_FILE_COLUMNS)
    rows = read_downloads(spark, indicator_files, INDICATOR_FILE_COLUMNS)
    joined = plan.joined_sources(spending.drop(*LINE_ORDER), rows, aliases, excluded, LINE_ORDER)
    return load_joined(joined, export_path, url, table)


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build, export and load the panel; return its rows as doubles."""
    return load_panel(spark, folder)


def rebuild_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Load the panel twice into the same destinations, as a rerun does.

    The second run finds the first run's export and table and replaces them.
    Returns the table as stored, measures widened to double.
    """
    export_path = output_dir(spark, "panel-rerun")
    url, table = panel_table_target(spark)
    for _ in range(2):
        load_panel(spark, folder, export_path, url, table)
    stored = read_panel_table(spark, url, table)
    return columns.conform_schema(stored, PANEL_SCHEMA)


def panel_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the panel as CSV, then read the export back as text."""
    path = f"{output_dir(spark, 'panel-export')}/panel"
    export_panel(panel_of(spark, folder), path)
    return read_panel_export(spark, path)


def panel_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the database panel table, then read it back (32-bit floats)."""
    url, table = panel_table_target(spark)
    write_panel_table(panel_of(spark, folder), url, table)
    return read_panel_table(spark, url, table)


def rejected_panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows the placeholder filter drops, written beside the panel export."""
    rejects = plan.panel_rejects(*_sources(spark, folder))
    path = f"{output_dir(spark, 'panel-rejects')}/rejects"
    csv_sink(rejects, path, mode="overwrite")
    return csv_scan(spark, path, columns=["country", "column", "raw"])


# ---------------------------------------------------------------- spending side


def spending_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The wide spending table as stored, every column text."""
    df = src.spending_wide(spark, folder)
    return df.select([col(c).cast("string").alias(c) for c in df.columns])


def spending_names_sanitized(spark: SparkSession, folder: str) -> DataFrame:
    return columns.sanitize_column_names(src.spending_wide(spark, folder))


def spending_measures_tagged(spark: SparkSession, folder: str) -> DataFrame:
    return columns.suffix_columns(src.spending_wide(spark, folder), "_Military", keep=[KEY])


def prepared_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Spending text with dots removed from names and measures tagged by source."""
    safe = columns.sanitize_column_names(src.spending_wide(spark, folder))
    return columns.suffix_columns(safe, "_Military", keep=[KEY])


def spending_as_doubles(spark: SparkSession, folder: str) -> DataFrame:
    return columns.cast_measures(src.spending_wide(spark, folder), WIDE_MEASURES)


def spending_cells_to_review(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_measures(src.spending_wide(spark, folder), KEY, WIDE_MEASURES)


def spending_without_excluded(spark: SparkSession, folder: str) -> DataFrame:
    return clean.exclude_entities(
        src.spending_wide(spark, folder), KEY, src.excluded_entities(spark, folder)
    )


def complete_spending_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_placeholder_rows(src.spending_wide(spark, folder), PLACEHOLDERS)


# ---------------------------------------------------------------- indicator side


def indicator_rows_without_codes(spark: SparkSession, folder: str) -> DataFrame:
    return columns.drop_columns(
        src.indicator_rows(spark, folder), ["country_code", "series_code"]
    )


def indicator_rows_with_names(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_null_keys(src.indicator_rows(spark, folder), "country_name")


def indicator_rows_canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    return clean.map_aliases(
        src.indicator_rows(spark, folder), "country_name", src.name_aliases(spark, folder)
    )


def standardized_indicator_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct indicator names with their canonical form, excluded ones dropped."""
    names = clean.standardize_names(
        src.indicator_rows(spark, folder).select("country_name"),
        "country_name",
        src.name_aliases(spark, folder),
        src.excluded_entities(spark, folder),
    )
    return names.select("original_name", F.col("country_name").alias(KEY))


def pivot_all_series(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot with one column per series name found in the data, misspellings included."""
    rows = src.indicator_rows(spark, folder)
    names = reshape.discovered_series(rows, "series_name")
    return reshape.pivot_series(
        rows.select("country_name", "series_name", "yr2023", "extract_id", "line_no"),
        key="country_name",
        series="series_name",
        value="yr2023",
        columns={n: n for n in names},
        order_by=["extract_id", "line_no"],
    )


def indicator_series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_catalog(src.indicator_rows(spark, folder))


def profile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extract_validation(src.indicator_rows(spark, folder))


# ---------------------------------------------------------------- tracing territories


def spending_without_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return plan.unmatched_entities(*_sources(spark, folder))


def suggested_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """New name rules to consider: unmatched spending names and indicator names that share their words."""
    unmatched = spending_without_indicators(spark, folder).select(KEY)
    spending = src.spending_wide(spark, folder).select(KEY)
    unused = standardized_indicator_names(spark, folder).join(spending, KEY, "left_anti").select("original_name")
    return contained_names(unused, unmatched)


def checked_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """What each name rule does: whether it is used, where it leads, and what it matches there.

    ``names`` counts the indicator names that become the rule's canonical name;
    with more than one, the panel can hold a territory several times.
    """
    spending, rows, aliases, excluded = _sources(spark, folder)
    found = rows.select("country_name").dropna().distinct()
    used = found.select(F.col("country_name").alias("variant"), F.lit(True).alias("used"))
    mapped = clean.map_aliases(found, "country_name", aliases)
    names = mapped.groupBy(F.col("country_name").alias("canonical")).agg(F.count("*").alias("names"))
    countries = spending.select(KEY).distinct()
    left_out = excluded.select(F.col("entity").alias("canonical"), F.lit(True).alias("excluded")).distinct()

    def in_spending(column: str, flag: str) -> DataFrame:
        return countries.select(F.col(KEY).alias(column), F.lit(True).alias(flag))

    checked = (
        follow_rules(aliases)
        .join(used, "variant", "left")
        .join(names, "canonical", "left")
        .join(in_spending("canonical", "in_spending"), "canonical", "left")
        .join(in_spending("final_name", "final_in_spending"), "final_name", "left")
        .join(left_out, "canonical", "left")
    )
    return checked.select(
        "variant",
        "canonical",
        F.coalesce("used", F.lit(False)).alias("used"),
        "final_name",
        "rules",
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("in_spending", "final_in_spending", "excluded")],
    )


def measure_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many territories each measure costs the panel, and poverty would cost it."""
    return plan.measure_coverage(*_sources(spark, folder))


def panel_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as it stood at each month's end, stored by month so that one can be read alone."""
    path = f"{output_dir(spark, 'panel-vintages')}/vintages"
    vintages = plan.panel_vintages(*_sources(spark, folder))
    vintages.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    schema = vintages.schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def revised_values(spark: SparkSession, folder: str) -> DataFrame:
    """How often downloads revised each territory's series, and which download the panel took."""
    return count_revisions(src.indicator_rows(spark, folder), [name for name, _, _ in KEPT_SERIES])


def panel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Measures that differ between the panel loaded before and the one built now."""
    return changed_measures(src.country_panel(spark, folder), panel_of(spark, folder), KEY, MEASURE_COLUMNS)


def repeated_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names occurring more than once in spending, cleaned indicators or the panel."""
    spending = quality.occurrences(src.spending_wide(spark, folder), KEY, "spending")
    names = standardized_indicator_names(spark, folder)
    indicators = (
        names.groupBy(F.col(KEY).alias("name"))
        .agg(F.countDistinct("original_name").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit("indicators").alias("source"), "name", "occurrences")
    )
    stored = quality.occurrences(src.country_panel(spark, folder), KEY, "panel")
    return spending.unionByName(indicators).unionByName(stored)


def territory_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per name seen in either source: rows per source, exclusion, and panel rows."""
    spending, rows, aliases, excluded = _sources(spark, folder)
    spend = spending.groupBy(F.col(KEY).alias("name")).agg(
        F.count(F.lit(1)).alias("spending_rows")
    )
    names = standardized_indicator_names(spark, folder)
    mapped = names.groupBy(F.col(KEY).alias("name")).agg(
        F.countDistinct("original_name").alias("indicator_names")
    )
    panel_rows = (
        plan.build_panel(spending, rows, aliases, excluded)
        .groupBy(F.col(KEY).alias("name"))
        .agg(F.count(F.lit(1)).alias("panel_rows"))
    )
    flagged = excluded.select(F.col("entity").alias("name")).distinct().withColumn(
        "excluded", F.lit(True)
    )
    all_names = spend.join(mapped, "name", "full")
    return all_names.join(flagged, "name", "left").join(panel_rows, "name", "left").select(
        "name",
        F.coalesce("spending_rows", F.lit(0)).cast("bigint").alias("spending_rows"),
        F.coalesce("indicator_names", F.lit(0)).cast("bigint").alias("indicator_names"),
        F.coalesce("excluded", F.lit(False)).alias("excluded"),
        F.coalesce("panel_rows", F.lit(0)).cast("bigint").alias("panel_rows"),
    )


# ---------------------------------------------------------------- the loaded panel table


def stored_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded panel with its declared schema (32-bit float measures)."""
    return columns.conform_schema(src.country_panel(spark, folder), PANEL_TABLE_SCHEMA)


def panel_readback(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty panel rows by country, then each measure (NULLs first)."""
    df = stored_panel(spark, folder)
    order = [F.col(c).asc_nulls_first() for c in PANEL_COLUMNS]
    return ranking.top_k(df, order, 20).withColumn("position", F.col("position").cast("int"))


def lookup_first_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one territory by exact name: the smallest name in the table."""
    df = stored_panel(spark, folder)
    smallest = df.select(F.min(KEY)).scalar()
    return clean.lookup_entity(df, KEY, smallest)


def panel_target_and_feature(spark: SparkSession, folder: str) -> DataFrame:
    return columns.select_columns(
        stored_panel(spark, folder), [KEY, REGRESSION_TARGET, "share_gdp_military"]
    )


def panel_as_doubles(spark: SparkSession, folder: str) -> DataFrame:
    return columns.conform_schema(src.country_panel(spark, folder), PANEL_SCHEMA)


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """The five panel rows with the highest military spending per head."""
    df = stored_panel(spark, folder).select(KEY, REGRESSION_TARGET)
    order = [F.col(REGRESSION_TARGET).desc_nulls_last(), F.col(KEY).asc()]
    return ranking.top_k(df, order, 5).withColumn("position", F.col("position").cast("int"))
