"""Approximate statistics for very large splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.operators._stats import attach_stats


def approx_distinct(
    df: DataFrame, columns: dict[str, str], by: Sequence[str] = (), rsd: float = 0.02
) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values: ``{output name: column}``."""
    return df.groupBy(*by).agg(
        *[F.approx_count_distinct(c, rsd).alias(name) for name, c in columns.items()]
    )


def heavy_hitters(
    df: DataFrame, key: str, by: Sequence[str] = (), support: float = 0.0075
) -> DataFrame:
    """Keys holding at least ``support`` of their group's non-NULL rows, with their counts.

    One scan: rows are counted per (group, key) with map-side partial aggregation, so the
    shuffle carries at most one partial count per key and task rather than the rows, and a key
    holding a third of the table costs no more than any other. Group totals are summed from
    those counts and broadcast (one row per group). The counts are exact, which is within any
    allowed estimation error.
    """
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    totals = counts.groupBy(*by).agg(F.sum("est_rows").alias("__total"))
    joined = attach_stats(counts, totals, by)
    return joined.where(F.col("est_rows") >= F.col("__total") * F.lit(support)).drop("__total")
