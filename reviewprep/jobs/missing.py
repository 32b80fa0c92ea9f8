"""Missing-value jobs: empty strings, drops, imputation and the missing-value reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewprep.functions.dates import parse_review_date
from reviewprep.functions.text import clean_text
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.operators.group import group_mode, impute_group_mode, impute_group_modes
from reviewprep.operators.missing import (
    drop_missing,
    empty_to_null,
    impute_constant,
    impute_mean,
    impute_mode,
)
from reviewprep.operators.profile import CATEGORICAL, NUMERIC, missing_counts, missing_report
from reviewprep.plans.preprocess import MODE_COLUMNS, REQUIRED_COLUMNS, TEXT_COLUMNS, clean_texts
from reviewprep.storage import stored

# Fallback product family for reviews whose product has no known family.
UNKNOWN_PARENT = -1
VOTE_COLUMNS = ("helpful_votes", "total_votes")
# Columns that a review can take over from other reviews of its product.
PRODUCT_COLUMNS = (
    "product_parent",
    "product_title",
    "vine",
    "verified_purchase",
    "review_date",
    "marketplace_id",
    "product_category_id",
)


def empty_to_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw reviews with "" turned into NULL in every string column (whitespace stays)."""
    return empty_to_null(inputs.reviews(spark, data_dir))


def drop_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews without the rows lacking a title, body or date."""
    df = inputs.reviews(spark, data_dir).select("_c0", *REQUIRED_COLUMNS)
    return drop_missing(df, REQUIRED_COLUMNS)


def impute_constant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review texts with NULL and "" replaced by the placeholder ""."""
    df = inputs.reviews(spark, data_dir).select("_c0", *TEXT_COLUMNS)
    return impute_constant(df, TEXT_COLUMNS, "")


def impute_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and flags with NULL replaced by their split's most frequent value."""
    df = inputs.routed(spark, data_dir).select("split", "_c0", *MODE_COLUMNS)
    return impute_mode(df, MODE_COLUMNS, by=["split"])


def impute_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote counts as doubles with NULL replaced by their split's mean."""
    df = inputs.routed(spark, data_dir).select(
        "split", "_c0", *[F.col(c).cast("double").alias(c) for c in VOTE_COLUMNS]
    )
    return impute_mean(df, VOTE_COLUMNS, by=["split"])


def group_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's most frequent product family, with its number of reviews."""
    return group_mode(inputs.reviews(spark, data_dir), "product_id", "product_parent")


def impute_group_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing product families filled from the product's other reviews, else -1."""
    df = inputs.reviews(spark, data_dir).select("_c0", "product_id", "product_parent")
    return impute_group_mode(df, "product_id", "product_parent", fallback=UNKNOWN_PARENT)


def fill_title_from_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cleaned titles filled with the product's most frequent cleaned title, else ""."""
    df = inputs.reviews(spark, data_dir).select(
        "_c0", "product_id", clean_text("product_title").alias("product_title")
    )
    return impute_group_mode(
        df, "product_id", "product_title", fallback="", missing_when=lambda c: c == ""
    )


def fill_category_from_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing category ids filled with the product's most frequent category id."""
    df = inputs.reviews(spark, data_dir).select("_c0", "product_id", "product_category_id")
    return impute_group_mode(df, "product_id", "product_category_id")


def complete_reviews_from_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the seven columns that describe a product or its reviews, filled from the same product.

    Titles are cleaned first, and "" counts as a gap. Only real dates count towards the usual review date,
    by their day; malformed ones stay as they are. Gaps without a known value stay NULL.
    """
    df = clean_texts(inputs.reviews(spark, data_dir).select("_c0", "product_id", *PRODUCT_COLUMNS), ["product_title"])
    df = stored(df.withColumns({c: F.nullif(c, F.lit("")) for c in PRODUCT_COLUMNS if df.schema[c].dataType == StringType()}), "product-columns")
    usual = {c: F.col(c) for c in PRODUCT_COLUMNS} | {"review_date": parse_review_date("review_date").cast("string")}
    return impute_group_modes(df, "product_id", usual)


def _raw_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.routed(spark, data_dir)


def missing_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per split: NULL (or NaN) counts of every numeric review column."""
    return missing_counts(_raw_routed(spark, data_dir), NUMERIC, by=["split"])


def missing_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per split: NULL counts of every string, boolean, date and timestamp column."""
    df = inputs.routed(spark, data_dir, keep_source=True)
    return missing_counts(df, CATEGORICAL, by=["split"])


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per split and raw column: family, missing count and the split's row count."""
    return missing_report(_raw_routed(spark, data_dir), by=["split"])


# Reference SQL (DuckDB) for the jobs above.
_STRINGS = ("source_file", "review_id", "product_id", "product_title", "vine",
            "verified_purchase", "review_headline", "review_body", "review_date")
EMPTY_TO_NULL_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"nullif({c}, '') AS {c}" for c in _STRINGS) + ") FROM reviews"
)
DROP_MISSING_SQL = (
    "SELECT _c0, product_title, review_body, review_date FROM reviews "
    "WHERE product_title IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL"
)
IMPUTE_CONSTANT_SQL = (
    "SELECT _c0, "
    + ", ".join(f"coalesce(nullif({c}, ''), '') AS {c}" for c in TEXT_COLUMNS)
    + " FROM reviews"
)
IMPUTE_MODE_SQL = (
    "SELECT r.split, r._c0, "
    + ", ".join(f"coalesce(r.{c}, m{i}.v) AS {c}" for i, c in enumerate(MODE_COLUMNS))
    + f" FROM {_sql.ROUTED} r "
    + " ".join(
        f"LEFT JOIN {_sql.mode_of(_sql.ROUTED, c, 'split')} m{i} ON m{i}.split = r.split"
        for i, c in enumerate(MODE_COLUMNS)
    )
)
IMPUTE_MEAN_SQL = (
    "SELECT r.split, r._c0, "
    + ", ".join(f"coalesce(CAST(r.{c} AS DOUBLE), m.{c}) AS {c}" for c in VOTE_COLUMNS)
    + f" FROM {_sql.ROUTED} r LEFT JOIN (SELECT split, "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in VOTE_COLUMNS)
    + f" FROM {_sql.ROUTED} GROUP BY split) m ON m.split = r.split"
)
GROUP_MODE_SQL = (
    "SELECT product_id, product_parent, n_reviews FROM (SELECT product_id, product_parent, "
    "count(*) AS n_reviews, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, "
    "product_parent) AS rn FROM reviews WHERE product_id IS NOT NULL AND product_parent IS NOT NULL "
    "GROUP BY product_id, product_parent) WHERE rn = 1"
)
IMPUTE_GROUP_MODE_SQL = (
    "SELECT r._c0, r.product_id, CAST(coalesce(r.product_parent, g.product_parent, -1) AS INTEGER) "
    f"AS product_parent FROM reviews r LEFT JOIN ({GROUP_MODE_SQL}) g ON g.product_id = r.product_id"
)
FILL_CATEGORY_FROM_PRODUCT_SQL = (
    "SELECT r._c0, r.product_id, coalesce(r.product_category_id, g.v) AS product_category_id "
    f"FROM reviews r LEFT JOIN {_sql.mode_of('reviews', 'product_category_id', 'product_id')} g "
    "ON g.product_id = r.product_id"
)
_CLEAN_TITLES = f"(SELECT _c0, product_id, nullif({_sql.clean('product_title')}, '') AS t FROM reviews)"
FILL_TITLE_FROM_PRODUCT_SQL = (
    "SELECT r._c0, r.product_id, coalesce(r.t, g.v, '') AS product_title "
    f"FROM {_CLEAN_TITLES} r LEFT JOIN {_sql.mode_of(_CLEAN_TITLES, 't', 'product_id')} g "
    "ON g.product_id = r.product_id"
)
_COMPLETE_INPUT = (
    f"(SELECT _c0, product_id, product_parent, nullif({_sql.clean('product_title')}, '') AS product_title, "
    "nullif(vine, '') AS vine, nullif(verified_purchase, '') AS verified_purchase, nullif(review_date, '') AS review_date, "
    f"marketplace_id, product_category_id, CAST({_sql.review_date()} AS VARCHAR) AS day FROM reviews)"
)
COMPLETE_REVIEWS_FROM_PRODUCT_SQL = (
    "SELECT r._c0, r.product_id, "
    + ", ".join(f"coalesce(r.{c}, g{i}.v) AS {c}" for i, c in enumerate(PRODUCT_COLUMNS))
    + f" FROM {_COMPLETE_INPUT} r "
    + " ".join(
        f"LEFT JOIN {_sql.mode_of(_COMPLETE_INPUT, 'day' if c == 'review_date' else c, 'product_id')} g{i} "
        f"ON g{i}.product_id = r.product_id"
        for i, c in enumerate(PRODUCT_COLUMNS)
    )
)
_NUMERIC = ("_c0", "product_parent", "marketplace_id", "product_category_id", "helpful_votes", "total_votes")
_CATEGORICAL = ("source_file", "ingested_at", "review_id", "product_id", "product_title", "vine",
                "verified_purchase", "review_headline", "review_body", "review_date")
MISSING_NUMERIC_SQL = (
    "SELECT split, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_{c}" for c in _NUMERIC)
    + f" FROM {_sql.ROUTED} GROUP BY split"
)
MISSING_CATEGORICAL_SQL = (
    "SELECT split, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_{c}" for c in _CATEGORICAL)
    + f" FROM (SELECT {_sql.split_of()} AS split, * FROM reviews) WHERE split IS NOT NULL GROUP BY split"
)
MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT split, '{fam}' AS family, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_missing, count(*) AS n_rows "
    f"FROM {_sql.ROUTED} GROUP BY split"
    for fam, cols in (("numeric", _NUMERIC), ("categorical", tuple(c for c in _CATEGORICAL if c != "source_file")))
    for c in cols
)
