"""Filters and name rules.

Rule tables (aliases, exclusions) grow with the data, so they are applied as
joins, never collected into literal lists on the driver.  Spark plans these as
broadcast joins only when it has measured the rule side as small (the
broadcast threshold, and at run time AQE); beyond that they stay shuffle joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import all_present, col


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (empty text counts as present)."""
    return df.na.drop(how="any", subset=list(columns))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is NULL."""
    return df.where(col(key).isNotNull())


def exclude_entities(
    df: DataFrame, key: str, excluded: DataFrame, entity: str = "entity"
) -> DataFrame:
    """Drop rows whose ``key`` equals any ``entity`` of ``excluded``, and NULL keys.

    A left anti join: repeated list entries change nothing, and the rule table
    is never brought to the driver.
    """
    rules = excluded.select(col(entity).alias("__excluded")).where(
        F.col("__excluded").isNotNull()
    )
    return df.where(col(key).isNotNull()).join(
        rules, col(key) == F.col("__excluded"), "left_anti"
    )


def drop_placeholder_rows(
    df: DataFrame, placeholders: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows in which no cell of ``columns`` is NULL or exactly a placeholder.

    Comparison is exact text: " ..." and "0.0" are values.  Run it before any
    cast, while the cells are still text.
    """
    return df.where(all_present(columns or df.columns, placeholders))


def lookup_entity(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly; pushed down to the source."""
    return df.where(col(key) == F.lit(value))


def map_aliases(
    df: DataFrame,
    key: str,
    aliases: DataFrame,
    variant: str = "variant",
    canonical: str = "canonical",
) -> DataFrame:
    """Replace each ``key`` equal to a variant by its canonical name, in one pass.

    With rules A -> B and B -> C, A becomes B: the lookup is a single left
    join, never repeated.  Other values, NULL included, pass unchanged.
    Variants are expected to be unique, so no row is multiplied.
    """
    rules = aliases.select(
        col(variant).alias("__variant"), col(canonical).alias("__canonical")
    )
    out_cols = [
        F.coalesce(F.col("__canonical"), col(c)).alias(c) if c == key else col(c)
        for c in df.columns
    ]
    return df.join(rules, col(key) == F.col("__variant"), "left").select(out_cols)


def standardize_names(
    names: DataFrame,
    key: str,
    aliases: DataFrame,
    excluded: DataFrame,
    original: str = "original_name",
) -> DataFrame:
    """Map each distinct name to its canonical form, then drop excluded results.

    Returns ``(original, key)``: the name as given and the name after one
    alias pass.  Two originals can share one result.
    """
    distinct = names.select(col(key)).where(col(key).isNotNull()).distinct()
    mapped = map_aliases(distinct.withColumn(original, col(key)), key, aliases)
    return exclude_entities(mapped, key, excluded).select(col(original), col(key))
