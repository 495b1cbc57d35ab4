"""Projections and schema operations: rename, tag, drop, select, cast.

Each is a single ``select``, so chains of them collapse into one projection
and Catalyst prunes every column a later step does not use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelkit.functions import col, to_double


def sanitize_column_names(df: DataFrame, remove: str = ".") -> DataFrame:
    """Remove every ``remove`` character from column names.

    A dot in a name would otherwise be read as a nested field.  Two names that
    become equal once cleaned are an error rather than a silent collision.
    """
    cleaned = [c.replace(remove, "") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {old!r} both become {new!r} once cleaned"
            )
        seen[new] = old
    return df.select([col(o).alias(n) for o, n in zip(df.columns, cleaned)])


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``keep``."""
    keep = set(keep)
    return df.select([col(c).alias(c if c in keep else c + suffix) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names absent from ``df`` are ignored."""
    return df.select([col(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns; names absent from ``df`` are ignored."""
    drop = set(names)
    return df.select([col(c) for c in df.columns if c not in drop])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select([col(c) for c in names])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose ``schema`` by column name, casting each column to its declared type.

    A declared column missing from ``df`` fails; extra columns are dropped.
    Unlike a round trip through an RDD this stays a projection, so it keeps
    column pruning and filter pushdown working through it.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def cast_measures(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Cast number text in ``columns`` to double.

    Decimal and scientific text, padded with white space, gives its value.
    Other text gives NULL, or fails the job when ``strict`` is set.
    """
    return df.withColumns({c: to_double(col(c), strict, label=c) for c in columns})
