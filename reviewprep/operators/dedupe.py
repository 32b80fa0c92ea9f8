"""Removing repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows comparing every column, NULL equal to NULL."""
    return df.distinct()


def latest_versions(
    df: DataFrame,
    key: str | Sequence[str] = "review_id",
    order: Sequence[str] = ("ingested_at", "_c0"),
) -> DataFrame:
    """One row per non-NULL ``key`` (one column or several): the row greatest in ``order`` (later columns break ties).

    ``max_by`` keeps one candidate per key in the partial aggregation, so repeated deliveries
    are reduced before the shuffle and no window sort is needed.
    """
    cols, keys = df.columns, [key] if isinstance(key, str) else list(key)
    best = (
        df.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("__row"))
    )
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in cols])
