"""Numeric features: flag encoding, weekday and percentile-scaled text length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.dates import day_of_week
from reviewprep.functions.flags import yes_no
from reviewprep.operators._stats import attach_stats
from reviewprep.operators.missing import impute_mode


def encode_yes_no(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each flag column, in place, by 1 for exactly "Y" and 0 otherwise."""
    return df.withColumns({c: yes_no(c) for c in columns})


def add_day_of_week(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Add ``<column>_day_of_week``: Sunday 0 to Saturday 6, NULL when not a date."""
    return df.withColumn(out or f"{column}_day_of_week", day_of_week(column))


def weekday_mode_fill(
    df: DataFrame, column: str, by: Sequence[str] = ("split",), out: str | None = None
) -> DataFrame:
    """Add the weekday and fill a NULL one with the group's most frequent weekday."""
    out = out or f"{column}_day_of_week"
    return impute_mode(add_day_of_week(df, column, out), [out], by)


def ratio(n: Column, p: Column) -> Column:
    """``n / p`` capped at 1: 1 when ``n > p``; NULL when ``n`` or ``p`` is NULL or ``p`` is 0."""
    return (
        F.when(n.isNull() | p.isNull() | (p == 0), F.lit(None).cast("double"))
        .when(n > p, F.lit(1.0))
        .otherwise(F.try_divide(n.cast("double"), p))
    )


def length_stats(
    df: DataFrame,
    columns: Sequence[str],
    q: float = 0.95,
    by: Sequence[str] = ("split",),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Per group, the q-percentile of the character length of each column.

    Exact percentiles interpolate linearly at position ``q * (count - 1)``; they keep one
    counter per distinct length, which stays small however many rows there are. With
    ``approx_accuracy`` the result is ``percentile_approx`` (an observed length).
    """
    aggs = []
    for c in columns:
        n = F.length(F.col(c))
        if approx_accuracy is None:
            p = F.percentile(n, F.lit(q))
        else:
            p = F.percentile_approx(n, F.lit(q), F.lit(approx_accuracy)).cast("double")
        aggs.append(p.alias(f"__p_{c}"))
    return df.groupBy(*by).agg(*aggs)


def length_ratio(
    df: DataFrame,
    columns: Sequence[str],
    q: float = 0.95,
    by: Sequence[str] = ("split",),
    fit: DataFrame | None = None,
    approx_accuracy: int | None = None,
    suffix: str = "_length",
) -> DataFrame:
    """Add ``<column>_length``: the length over the group's q-percentile of lengths, in [0, 1].

    NULL text is left out of the percentile and gives NULL; "" counts as length 0. ``fit``
    supplies the rows the percentiles are taken from (default ``df``). The statistics have one
    row per group and are broadcast.
    """
    stats = length_stats(fit if fit is not None else df, columns, q, by, approx_accuracy)
    joined = attach_stats(df, stats, by)
    feats = {
        f"{c}{suffix}": ratio(F.length(F.col(c)), F.col(f"__p_{c}")) for c in columns
    }
    return joined.withColumns(feats).drop(*[f"__p_{c}" for c in columns])
