"""Joins on keys that may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are spread over.
SALTS = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    salts: int = SALTS,
) -> DataFrame:
    """Join ``left`` to ``right`` (unique ``right_key``) with every key spread over ``salts`` tasks.

    Each left row takes a salt from a hash of all its columns and each right row is repeated once
    per salt, so no search for hot keys is needed and both sides are read once. ``right`` should
    be small beside ``left``, as a table with one row per key is. ``how`` is "left" or "inner".
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    left = left.withColumn("__salt", F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int"))
    right = right.withColumn("__right_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = (left[left_key] == right[right_key]) & (left["__salt"] == right["__right_salt"])
    return left.join(right, same, how).drop("__salt", "__right_salt")
