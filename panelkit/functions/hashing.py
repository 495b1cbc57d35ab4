"""Deterministic row assignment from a key.

A seeded ``randomSplit`` depends on how rows are partitioned, so the same seed
can give a different training set after a repartition.  Hashing the key gives
the same answer on any layout, and rows sharing a key always land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, salt: str, modulus: int) -> Column:
    """First 8 hex digits of md5(salt || key), as an unsigned integer, mod ``modulus``."""
    digits = F.substring(F.md5(F.concat(F.lit(salt), key)), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("bigint"), F.lit(modulus)).cast("int")
