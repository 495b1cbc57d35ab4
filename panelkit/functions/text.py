"""Column expressions over raw text cells.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, a decimal number with an optional
# exponent, optional white space.  "1.5e-05" and " 7 " match; "xxx", "..."
# and "1.5d" (which Spark's own cast would accept) do not.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def quote(name: str) -> str:
    """Back-quote a column name so dots, spaces and back-quotes stay literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that never parses the name as a nested field."""
    return F.col(quote(name))


def is_number_text(c: Column) -> Column:
    """True where the text is a plain decimal or scientific number."""
    return c.rlike(NUMBER_PATTERN)


def is_placeholder(c: Column, placeholders: Sequence[str]) -> Column:
    """True where the text equals one of the placeholders exactly (NULL on NULL)."""
    return c.isin(list(placeholders))


def is_missing(c: Column, placeholders: Sequence[str]) -> Column:
    """True where the cell is NULL or exactly a placeholder; never NULL itself."""
    return c.isNull() | F.coalesce(is_placeholder(c, placeholders), F.lit(False))


def all_present(columns: Iterable[str], placeholders: Sequence[str]) -> Column:
    """True when none of the columns is NULL or a placeholder."""
    conds = [~is_missing(col(c), placeholders) for c in columns]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def first_missing(columns: Sequence[str], placeholders: Sequence[str]) -> Column:
    """Name of the first column that is NULL or a placeholder, else NULL."""
    expr = F.lit(None).cast("string")
    for c in reversed(list(columns)):
        expr = F.when(is_missing(col(c), placeholders), F.lit(c)).otherwise(expr)
    return expr


def to_double(c: Column, strict: bool = False, label: str = "value") -> Column:
    """Cast number text to double.

    Text that is not a number gives NULL, or fails the job when ``strict`` is
    set (NULL input stays NULL either way).  The pattern guard keeps Spark's
    wider cast syntax ("1.5d", "Infinity") out, so results do not depend on
    the session's ANSI setting.
    """
    ok = is_number_text(c)
    if strict:
        bad = F.raise_error(F.concat(F.lit(f"not a number in {label}: "), c))
        return F.when(c.isNull(), F.lit(None).cast("double")).when(
            ok, c.cast("double")
        ).otherwise(bad.cast("double"))
    return F.when(ok, c.cast("double"))
