"""Missing-value handling: empty strings, row drops and imputation.

What counts as missing differs by operator and is stated on each function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.operators._stats import attach_stats


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn "" into NULL in the given (default: every) string column; whitespace stays."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def drop_missing(
    df: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Remove rows where any of ``columns`` is NULL (or NaN); "" is a value.

    With ``where``, only rows satisfying it are subject to the drop, e.g. ``split = 'train'``.
    """
    missing = None
    for c in columns:
        m = is_missing(df, c)
        missing = m if missing is None else missing | m
    if missing is None:
        return df
    if where is not None:
        missing = F.coalesce(where, F.lit(False)) & missing
    return df.where(~missing)


def impute_constant(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Replace NULL, and "" in string columns, by ``value``."""
    out = {}
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, T.StringType):
            col = F.nullif(col, F.lit(""))
        out[c] = F.coalesce(col, F.lit(value).cast(df.schema[c].dataType))
    return df.withColumns(out)


def _fill(df: DataFrame, columns: Sequence[str], stat_name, where: Column | None) -> DataFrame:
    out = {}
    for c in columns:
        stat = F.col(stat_name(c))
        cond = F.col(c).isNull()
        if where is not None:
            cond = cond & F.coalesce(where, F.lit(False))
        out[c] = F.when(cond, stat.cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(out).drop(*[stat_name(c) for c in columns])


def mode_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-NULL value per group and column, the smallest winning ties.

    ``mode`` keeps one counter per distinct value of a group, which suits keys and flags; for
    high-cardinality values use :func:`reviewprep.operators.group.group_mode`.
    """
    return df.groupBy(*by).agg(*[F.mode(F.col(c), True).alias(f"__mode_{c}") for c in columns])


def impute_mode(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    where: Column | None = None,
    fit: DataFrame | None = None,
    small_groups: bool = True,
) -> DataFrame:
    """Replace NULL by the most frequent non-NULL value of the row's group (``by``).

    Ties go to the smallest value; a group without values leaves NULL; "" is a value.
    ``fit`` supplies the rows the modes are taken from (default ``df``) and ``where`` limits
    which rows are filled. ``small_groups`` declares that ``by`` has a bounded number of values,
    so the statistics are broadcast.
    """
    stats = mode_stats(fit if fit is not None else df, columns, by)
    joined = attach_stats(df, stats, by, small=small_groups)
    return _fill(joined, columns, lambda c: f"__mode_{c}", where)


def mean_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean of the non-NULL, non-NaN values per group and column."""
    aggs = []
    for c in columns:
        col = F.col(c).cast("double")
        aggs.append(F.avg(F.when(~F.isnan(col), col)).alias(f"__mean_{c}"))
    return df.groupBy(*by).agg(*aggs)


def impute_mean(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    where: Column | None = None,
    fit: DataFrame | None = None,
    small_groups: bool = True,
) -> DataFrame:
    """Replace NULL by the group's mean; NaN is neither used for the mean nor replaced."""
    stats = mean_stats(fit if fit is not None else df, columns, by)
    joined = attach_stats(df, stats, by, small=small_groups)
    return _fill(joined, columns, lambda c: f"__mean_{c}", where)
