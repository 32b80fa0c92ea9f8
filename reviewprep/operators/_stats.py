"""Joining per-group statistics back onto the rows they were computed from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__stats_key"


def attach_stats(
    df: DataFrame,
    stats: DataFrame,
    by: Sequence[str],
    small: bool = True,
) -> DataFrame:
    """Left-join ``stats`` (one row per value of ``by``) onto ``df`` without losing rows.

    Keys are matched null-safely, so rows whose group key is NULL find their group's statistics.
    With an empty ``by`` the single statistics row is joined on a constant key, which plans as a
    broadcast hash join rather than a cross join. ``small`` declares that the number of groups is
    bounded (for example by the three split names), which makes broadcasting the statistics
    safe; otherwise Spark chooses the join strategy from its size estimates and AQE.
    """
    by = list(by)
    if not by:
        left = df.withColumn(_KEY, F.lit(0))
        right = stats.withColumn(_KEY, F.lit(0))
        right = F.broadcast(right) if small else right
        return left.join(right, _KEY, "left").drop(_KEY)
    renamed = stats.select(
        *[F.col(k).alias(f"{_KEY}_{k}") for k in by],
        *[c for c in stats.columns if c not in by],
    )
    renamed = F.broadcast(renamed) if small else renamed
    cond = [df[k].eqNullSafe(renamed[f"{_KEY}_{k}"]) for k in by]
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"{_KEY}_{k}" for k in by])
