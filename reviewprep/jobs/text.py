"""Text-cleaning jobs over the three review text columns, and the profiles of cleaned text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.text import clean_text, strip_emoji, strip_html, strip_symbols
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.plans.preprocess import TEXT_COLUMNS

# The number of symbol runs the capped cleaning variant deletes from each value.
ORIGINAL_SYMBOL_RUN_CAP = 32
# Quantiles reported by the approximate length profile.
LENGTH_QUANTILES = (0.5, 0.9, 0.95, 0.99)


def _per_text_column(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    df = inputs.reviews(spark, data_dir)
    return df.select("_c0", *[fn(F.col(c)).alias(c) for c in TEXT_COLUMNS])


def strip_html_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete HTML-like tags from the three text columns."""
    return _per_text_column(spark, data_dir, strip_html)


def strip_emoji_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete characters of the emoji ranges from the three text columns."""
    return _per_text_column(spark, data_dir, strip_emoji)


def strip_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every disallowed character from the three text columns."""
    return _per_text_column(spark, data_dir, strip_symbols)


def strip_symbols_capped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete only the first 32 runs of disallowed characters of each value."""
    return _per_text_column(
        spark, data_dir, lambda c: strip_symbols(c, max_runs=ORIGINAL_SYMBOL_RUN_CAP)
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags, then emoji, then symbols, over the three text columns."""
    return _per_text_column(spark, data_dir, clean_text)


def _unpivot_wide(wide: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Reshape ``split`` + ``<metric>__<column>`` into one row per split and text column."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{m}__{c}").cast(t).alias(m) for m, t in metrics.items()],
            )
            for c in TEXT_COLUMNS
        ]
    )
    return wide.select("split", F.explode(entries).alias("e")).select("split", "e.*")


def text_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and text column: values changed or emptied by cleaning, and characters removed.

    One wide aggregation over the rows; only its three-row result is reshaped.
    """
    # Each value is cleaned once, in a projection, before the aggregation reads it four times.
    df = inputs.routed(spark, data_dir).select(
        "split", *TEXT_COLUMNS, *[clean_text(c).alias(f"__clean_{c}") for c in TEXT_COLUMNS]
    )
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for c in TEXT_COLUMNS:
        raw = F.col(c)
        cleaned = F.col(f"__clean_{c}")
        aggs += [
            F.count_if(raw.isNull()).alias(f"n_null__{c}"),
            F.count_if(raw.isNotNull() & (cleaned != raw)).alias(f"n_changed__{c}"),
            F.count_if((raw != "") & (cleaned == "")).alias(f"n_emptied__{c}"),
            F.sum(F.length(raw) - F.length(cleaned)).alias(f"chars_removed__{c}"),
        ]
    wide = df.groupBy("split").agg(*aggs)
    wide = wide.withColumns({f"n_rows__{c}": F.col("__rows") for c in TEXT_COLUMNS})
    out = _unpivot_wide(
        wide,
        {
            "n_rows": "bigint",
            "n_null": "bigint",
            "n_changed": "bigint",
            "n_emptied": "bigint",
            "chars_removed": "bigint",
        },
    )
    return out.withColumn("chars_removed", F.coalesce("chars_removed", F.lit(0).cast("bigint")))


def text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and text column: count, min, max, mean and exact p50/p95 of cleaned lengths.

    Exact percentiles keep one counter per distinct length, a number bounded by the longest
    text rather than by the row count.
    """
    # Lengths are computed once, in a projection, before the aggregation reads them five times.
    df = inputs.routed(spark, data_dir).select(
        "split", *[F.length(clean_text(c)).alias(f"__n_{c}") for c in TEXT_COLUMNS]
    )
    aggs: list[Column] = []
    for c in TEXT_COLUMNS:
        n = F.col(f"__n_{c}")
        aggs += [
            F.count(n).alias(f"n_values__{c}"),
            F.min(n).alias(f"min_len__{c}"),
            F.max(n).alias(f"max_len__{c}"),
            F.avg(n).alias(f"mean_len__{c}"),
            F.percentile(n, F.array(F.lit(0.5), F.lit(0.95))).alias(f"__p__{c}"),
        ]
    wide = df.groupBy("split").agg(*aggs)
    wide = wide.withColumns(
        {
            **{f"p50__{c}": F.col(f"__p__{c}")[0] for c in TEXT_COLUMNS},
            **{f"p95__{c}": F.col(f"__p__{c}")[1] for c in TEXT_COLUMNS},
        }
    )
    return _unpivot_wide(
        wide,
        {
            "n_values": "bigint",
            "min_len": "int",
            "max_len": "int",
            "mean_len": "double",
            "p50": "double",
            "p95": "double",
        },
    )


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per split, text column and quantile, an observed cleaned length near that quantile.

    ``percentile_approx`` with ``accuracy`` 10000 keeps the rank error within 1/10000 of the
    count using a fixed-size sketch per group.
    """
    df = inputs.routed(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in LENGTH_QUANTILES])
    aggs = [
        F.percentile_approx(F.length(clean_text(c)), qs, F.lit(accuracy)).alias(f"__q__{c}")
        for c in TEXT_COLUMNS
    ]
    wide = df.groupBy("split").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(q).cast("double").alias("q"),
                F.col(f"__q__{c}")[i].cast("int").alias("value"),
            )
            for c in TEXT_COLUMNS
            for i, q in enumerate(LENGTH_QUANTILES)
        ]
    )
    return wide.select("split", F.explode(entries).alias("e")).select("split", "e.*")


# Reference SQL (DuckDB) for the jobs above.
STRIP_HTML_SQL = (
    "SELECT _c0, "
    + ", ".join(f"{_sql.html(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM reviews"
)
STRIP_EMOJI_SQL = (
    "SELECT _c0, "
    + ", ".join(f"{_sql.emoji(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM reviews"
)
STRIP_SYMBOLS_SQL = (
    "SELECT _c0, "
    + ", ".join(f"{_sql.symbols(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM reviews"
)
STRIP_SYMBOLS_CAPPED_SQL = (
    "SELECT _c0, "
    + ", ".join(
        f"{_sql.symbols_capped(c, ORIGINAL_SYMBOL_RUN_CAP)} AS {c}" for c in TEXT_COLUMNS
    )
    + " FROM reviews"
)
CLEAN_TEXT_COLUMNS_SQL = (
    "SELECT _c0, "
    + ", ".join(f"{_sql.clean(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM reviews"
)
TEXT_CLEANING_IMPACT_SQL = " UNION ALL ".join(
    f"SELECT split, '{c}' AS column_name, count(*) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {_sql.clean(c)} <> {c}) AS BIGINT) AS n_changed, "
    f"CAST(count(*) FILTER (WHERE {c} <> '' AND {_sql.clean(c)} = '') AS BIGINT) AS n_emptied, "
    f"CAST(coalesce(sum(length({c}) - length({_sql.clean(c)})), 0) AS BIGINT) AS chars_removed "
    f"FROM {_sql.ROUTED} GROUP BY split"
    for c in TEXT_COLUMNS
)
TEXT_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT split, '{c}' AS column_name, count(n) AS n_values, CAST(min(n) AS INTEGER) AS min_len, "
    f"CAST(max(n) AS INTEGER) AS max_len, avg(n) AS mean_len, "
    f"quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.95) AS p95 "
    f"FROM (SELECT split, length({_sql.clean(c)}) AS n FROM {_sql.ROUTED}) GROUP BY split"
    for c in TEXT_COLUMNS
)
