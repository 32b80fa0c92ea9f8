"""Feature and lookup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.text import clean_text
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.operators.features import (
    add_day_of_week,
    encode_yes_no,
    length_ratio,
    weekday_mode_fill,
)
from reviewprep.operators.lookup import lookup_join
from reviewprep.plans.preprocess import (
    FLAG_COLUMNS,
    LENGTH_COLUMNS,
    PERCENTILE,
    fill_marketplace_name,
)

# Rank accuracy of the approximate percentile (error about 1/accuracy of the count).
APPROX_ACCURACY = 10_000


def lookup_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with both lookup names; rows with NULL or unknown keys are dropped."""
    df = inputs.reviews(spark, data_dir).select("_c0", "product_category_id", "marketplace_id")
    df = lookup_join(df, inputs.categories(spark, data_dir), "product_category_id")
    df = lookup_join(df, inputs.marketplaces(spark, data_dir), "marketplace_id")
    return df.select("_c0", "product_category_id", "product_category", "marketplace_id", "marketplace")


def encode_yes_no_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """vine and verified_purchase as 1 for exactly "Y", else 0."""
    df = inputs.reviews(spark, data_dir).select("_c0", "vine", "verified_purchase")
    return encode_yes_no(df, FLAG_COLUMNS)


def day_of_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review date and its weekday, Sunday 0."""
    df = inputs.reviews(spark, data_dir).select("_c0", "review_date")
    return add_day_of_week(df, "review_date")


def _cleaned_lengths_input(spark: SparkSession, data_dir: str) -> DataFrame:
    df = inputs.routed(spark, data_dir)
    return df.select("split", "_c0", *[clean_text(c).alias(c) for c in LENGTH_COLUMNS])


def length_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned headline and body lengths over their split's exact 95th percentile."""
    df = length_ratio(_cleaned_lengths_input(spark, data_dir), LENGTH_COLUMNS, PERCENTILE)
    return df.select("split", "_c0", "review_headline_length", "review_body_length")


def approx_length_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length ratios over an approximate 95th percentile (a fixed-size sketch per split)."""
    df = length_ratio(
        _cleaned_lengths_input(spark, data_dir),
        LENGTH_COLUMNS,
        PERCENTILE,
        approx_accuracy=APPROX_ACCURACY,
    )
    return df.select("split", "_c0", "review_headline_length", "review_body_length")


def weekday_mode_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review weekday, a missing one filled with the split's most frequent weekday."""
    df = inputs.routed(spark, data_dir).select("split", "_c0", "review_date")
    return weekday_mode_fill(df, "review_date").select("split", "_c0", "review_date_day_of_week")


def marketplace_name_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with a marketplace name, "UNDEFINED" when the key or name is missing."""
    df = inputs.reviews(spark, data_dir).select("_c0", "marketplace_id")
    df = lookup_join(df, inputs.marketplaces(spark, data_dir), "marketplace_id", how="left")
    return fill_marketplace_name(df).select("_c0", "marketplace_id", "marketplace")


def unknown_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and lookup, each NULL or unknown key with the number of rows holding it.

    Rows are first counted per split and key, so only those small counts meet the lookups.
    """
    df = inputs.routed(spark, data_dir)
    parts = []
    for lookup, key, table in (
        ("category", "product_category_id", inputs.categories(spark, data_dir)),
        ("marketplace", "marketplace_id", inputs.marketplaces(spark, data_dir)),
    ):
        counts = df.groupBy("split", F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        ids = table.select(F.col("id").alias("__id")).distinct()
        unknown = counts.join(ids, counts["key_value"] == ids["__id"], "left_anti")
        parts.append(unknown.select("split", F.lit(lookup).alias("lookup"), "key_value", "n_rows"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) for the jobs above.
LOOKUP_JOIN_SQL = (
    "SELECT r._c0, r.product_category_id, c.product_category, r.marketplace_id, m.marketplace "
    f"FROM reviews r JOIN {_sql.CATEGORY_LOOKUP} c ON c.id = r.product_category_id "
    f"JOIN {_sql.MARKETPLACE_LOOKUP} m ON m.id = r.marketplace_id"
)
ENCODE_YES_NO_SQL = (
    f"SELECT _c0, {_sql.yes_no('vine')} AS vine, "
    f"{_sql.yes_no('verified_purchase')} AS verified_purchase FROM reviews"
)
DAY_OF_WEEK_SQL = f"SELECT _c0, review_date, {_sql.weekday()} AS review_date_day_of_week FROM reviews"
_LENGTHS = (
    f"(SELECT split, _c0, length({_sql.clean('review_headline')}) AS h, "
    f"length({_sql.clean('review_body')}) AS b FROM {_sql.ROUTED})"
)
LENGTH_RATIO_SQL = (
    "SELECT l.split, l._c0, "
    "CASE WHEN p.ph = 0 THEN NULL WHEN l.h > p.ph THEN 1.0 ELSE l.h / nullif(p.ph, 0) END AS review_headline_length, "
    "CASE WHEN p.pb = 0 THEN NULL WHEN l.b > p.pb THEN 1.0 ELSE l.b / nullif(p.pb, 0) END AS review_body_length "
    f"FROM {_LENGTHS} l JOIN (SELECT split, quantile_cont(h, 0.95) AS ph, "
    f"quantile_cont(b, 0.95) AS pb FROM {_LENGTHS} GROUP BY split) p ON p.split = l.split"
)
_WEEKDAYS = f"(SELECT split, _c0, {_sql.weekday()} AS w FROM {_sql.ROUTED})"
WEEKDAY_MODE_FILL_SQL = (
    "SELECT r.split, r._c0, coalesce(r.w, m.v) AS review_date_day_of_week "
    f"FROM {_WEEKDAYS} r LEFT JOIN {_sql.mode_of(_WEEKDAYS, 'w', 'split')} m ON m.split = r.split"
)
MARKETPLACE_NAME_FILL_SQL = (
    "SELECT r._c0, r.marketplace_id, coalesce(nullif(m.marketplace, ''), 'UNDEFINED') AS marketplace "
    f"FROM reviews r LEFT JOIN {_sql.MARKETPLACE_LOOKUP} m ON m.id = r.marketplace_id"
)
UNKNOWN_LOOKUP_KEYS_SQL = (
    "SELECT split, 'category' AS lookup, product_category_id AS key_value, count(*) AS n_rows "
    f"FROM {_sql.ROUTED} r WHERE product_category_id IS NULL OR product_category_id NOT IN "
    f"(SELECT id FROM {_sql.CATEGORY_LOOKUP}) GROUP BY 1, 2, 3 UNION ALL "
    "SELECT split, 'marketplace', marketplace_id, count(*) "
    f"FROM {_sql.ROUTED} r WHERE marketplace_id IS NULL OR marketplace_id NOT IN "
    f"(SELECT id FROM {_sql.MARKETPLACE_LOOKUP}) GROUP BY 1, 2, 3"
)
