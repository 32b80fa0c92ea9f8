"""Most frequent value per key, and filling gaps from other rows with the same key.

Both operators count ``(key, value)`` pairs first, so the shuffle carries partial counts rather
than rows and a product holding a large share of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.operators.skew import salted_join


def group_mode(df: DataFrame, key: str, value: str, count_col: str = "n_reviews") -> DataFrame:
    """One row per non-NULL ``key`` with its most frequent non-NULL ``value``.

    Ties go to the smallest value (strings by code point). ``count_col`` is the number of rows
    of the key carrying that value. Keys without any value give no row.
    """
    counts = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    # The smallest (-count, value) pair is the highest count with the smallest value.
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v"))).alias("__best")
    )
    return best.select(
        key,
        F.col("__best.v").alias(value),
        (-F.col("__best.neg")).alias(count_col),
    )


def impute_group_mode(
    df: DataFrame,
    key: str,
    value: str,
    fallback=None,
    missing_when=None,
    fit: DataFrame | None = None,
) -> DataFrame:
    """Fill a missing ``value`` with its key's most frequent value, else ``fallback``.

    A value is missing when it is NULL, or when ``missing_when`` (a function of the value
    column) holds. Only rows with a missing value go through the join with the per-key modes;
    the others pass straight through, so the join shuffles a small fraction of the table. The
    join is salted, so a key holding most of those rows is spread over several tasks (see
    :func:`reviewprep.operators.skew.salted_join`).
    ``fit`` supplies the rows the modes are taken from (default ``df``), after the same
    missing-value rule.
    """
    missing = F.col(value).isNull()
    if missing_when is not None:
        missing = missing | missing_when(F.col(value))
    fit = fit if fit is not None else df
    usable = fit.where(~missing) if missing_when is not None else fit
    modes = group_mode(usable, key, value).select(
        F.col(key).alias("__gm_key"), F.col(value).alias("__gm_value")
    )
    present = df.where(~missing)
    absent = df.where(missing)
    filled = salted_join(absent, modes, key, "__gm_key", "left")
    dtype = df.schema[value].dataType
    fill_value = F.col("__gm_value")
    if fallback is not None:
        fill_value = F.coalesce(fill_value, F.lit(fallback).cast(dtype))
    filled = filled.withColumn(value, fill_value.cast(dtype)).drop("__gm_key", "__gm_value")
    return present.unionByName(filled.select(*df.columns))


def group_modes(df: DataFrame, key: str, columns: Mapping[str, Column]) -> DataFrame:
    """One row per non-NULL ``key`` with the most frequent non-NULL value of each of ``columns``.

    Ties go to the smallest value. All columns are counted in one aggregation over (key, column, value),
    which Spark reduces before the shuffle, and ranked in a second over those counts.
    """
    # Whole numbers and texts have a field each, so that both keep their own order.
    types = {name: dtype for name, dtype in df.select(*[c.alias(n) for n, c in columns.items()]).dtypes}
    text = {name: types[name] == "string" for name in columns}
    entry = lambda name, c: F.struct(
        F.lit(name).alias("column"),
        (F.lit(None) if text[name] else c).cast("long").alias("number"),
        (c if text[name] else F.lit(None)).cast("string").alias("text"),
    )
    entries = F.array(*[entry(name, c) for name, c in columns.items()])
    values = df.where(F.col(key).isNotNull()).select(key, F.explode(entries).alias("e")).select(key, "e.*")
    counts = values.where("number is not null or text is not null").groupBy(key, "column", "number", "text").count()
    best = lambda name: F.min(F.when(F.col("column") == name, F.struct(-F.col("count"), "number", "text")))
    found = counts.groupBy(key).agg(*[best(name).alias(name) for name in columns])
    return found.select(key, *[F.col(name)["text" if text[name] else "number"].cast(types[name]).alias(name) for name in columns])


def impute_group_modes(df: DataFrame, key: str, columns: Mapping[str, Column]) -> DataFrame:
    """Fill NULLs in several columns with the most frequent value that rows of the same ``key`` have.

    ``columns`` maps each column to the values that count, an expression that is NULL for those that do
    not. Filled values never count. Rows without a gap pass straight through; the others are joined once,
    on a salted key.
    """
    modes = group_modes(df, key, columns)
    modes = modes.select(F.col(key).alias("__gm_key"), *[F.col(c).alias(f"__gm_{c}") for c in columns])
    gap = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    filled = salted_join(df.where(gap), modes, key, "__gm_key", "left")
    filled = filled.withColumns({c: F.coalesce(c, f"__gm_{c}") for c in columns})
    return df.where(~gap).unionByName(filled.select(*df.columns))
