"""Joins of the review table with small id -> name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups with at most this many rows are broadcast; larger ones go through a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the lookup, not of the fact table, so it
    is cheap; a lookup that turns out larger is joined by shuffle instead of exhausting memory.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def _sized(lookup: DataFrame, max_broadcast_rows: int | None) -> DataFrame:
    """``lookup`` as the build side: with ``max_broadcast_rows`` after counting its rows,
    otherwise as it is, leaving the choice to Spark's size estimate of the lookup."""
    if max_broadcast_rows is None:
        return lookup
    return bounded_broadcast(lookup, max_broadcast_rows)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str = "id",
    how: str = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Attach the lookup's other columns on ``df[left_on] == lookup[right_on]``.

    The lookup key is renamed before the join, so a fact column with the same name cannot make
    the condition ambiguous, and dropped afterwards. ``how="inner"`` drops rows whose key is
    NULL or unknown; ``how="left"`` keeps them with NULL names. The lookup's keys must be unique.

    By default Spark broadcasts the lookup when its estimated size (for a file, the file size)
    is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise. For a
    lookup computed in a way Spark cannot size, pass ``max_broadcast_rows`` to broadcast it
    after counting at most that many rows.
    """
    key = "__lookup_key"
    right = _sized(lookup.withColumnRenamed(right_on, key), max_broadcast_rows)
    return df.join(right, df[left_on] == right[key], how).drop(key)


def key_known(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    flag: str,
    right_on: str = "id",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Add boolean ``flag``: whether ``df[left_on]`` is a key of ``lookup`` (NULL keys: false).

    The join strategy is chosen as in :func:`lookup_join`.
    """
    ids = lookup.select(F.col(right_on).alias("__known_key")).distinct()
    ids = _sized(ids, max_broadcast_rows)
    out = df.join(ids, df[left_on] == ids["__known_key"], "left")
    return out.withColumn(flag, F.col("__known_key").isNotNull()).drop("__known_key")
