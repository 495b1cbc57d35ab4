"""Running totals over long arrays as column expressions, without Python workers.

Spark has no running total for arrays, and appending to a list at every element
copies the list each time.  Here the elements are taken in blocks, so an array
of ``n`` elements takes about ``n`` times the block size in steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def with_value(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def in_blocks(values: Column) -> Column:
    """The array cut into arrays of ``BLOCK`` elements; an empty one gives one empty block."""
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, all before it merged, from 0 on.

    ``merge`` is associative and keeps a value merged with 0, as a sum does, or
    the maximum of numbers from 0.
    """

    def scan(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("before"))

        def step(state: Column, value: Column) -> Column:
            before = F.concat(state["before"], F.array(state["last"]))
            return F.struct(merge(state["last"], value).alias("last"), before.alias("before"))

        return F.aggregate(part, start, step)

    def joined(parts: Column) -> Column:
        ahead = scan(F.transform(parts, lambda p: p["last"]))["before"]
        return F.flatten(F.zip_with(parts, ahead, lambda p, a: F.transform(p["before"], lambda b: merge(a, b))))

    return with_value(values, lambda v: with_value(F.transform(in_blocks(v), scan), joined))
