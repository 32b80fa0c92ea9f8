"""Reporting jobs over the raw and latest review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewprep.functions.dates import parse_review_date
from reviewprep.functions.text import clean_text
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.operators.dedupe import latest_versions
from reviewprep.operators.sketches import approx_distinct, heavy_hitters
from reviewprep.plans.preprocess import clean_texts, route_splits

TOP_K = 10
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02
# Share of a split's rows that makes a product heavily reviewed.
HEAVY_SUPPORT = 0.0075


def _latest(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Latest version of each review, keeping only ``columns`` (plus the key and ordering).

    The whole kept row travels through the per-review aggregation, and Spark cannot prune
    fields inside it, so unneeded columns (long texts above all) are dropped before it.
    """
    fixed = ("review_id", "ingested_at", "_c0")
    keep = [*fixed, *[c for c in columns if c not in fixed]]
    return latest_versions(inputs.reviews(spark, data_dir).select(*keep))


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product over the latest review versions: counts, flags, votes, body length, dates.

    Partial aggregation reduces each product map-side, so a product with a large share of the
    reviews does not concentrate rows in one task.
    """
    latest = _latest(
        spark, data_dir, "product_id", "vine", "verified_purchase", "helpful_votes",
        "total_votes", "review_body", "review_date",
    )
    df = latest.where(F.col("product_id").isNotNull()).select(
        "product_id",
        "vine",
        "verified_purchase",
        "helpful_votes",
        "total_votes",
        F.length(clean_text("review_body")).alias("__body_len"),
        parse_review_date("review_date").alias("__date"),
    )
    date, body = F.col("__date"), F.col("__body_len")
    return df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("vine") == "Y").alias("n_vine"),
        F.count_if(F.col("verified_purchase") == "Y").alias("n_verified"),
        F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.avg(body).alias("mean_body_len"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed products of each split over the latest versions, ties included.

    ``rank() <= 10`` lets Spark insert a per-partition group limit before the window's shuffle,
    so only candidate products per partition reach the final ranking.
    """
    df = route_splits(_latest(spark, data_dir, "source_file", "product_id")).where(
        F.col("product_id").isNotNull()
    )
    counts = df.groupBy("split", "product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    w = Window.partitionBy("split").orderBy(F.col("n_reviews").desc())
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= TOP_K)


def daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct review ids per review day and marketplace over all raw rows."""
    df = inputs.reviews(spark, data_dir).select(
        parse_review_date("review_date").alias("review_day"), "marketplace_id", "review_id"
    )
    return df.where(F.col("review_day").isNotNull()).groupBy("review_day", "marketplace_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("review_id").alias("n_reviews"),
    )


def monthly_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review month and marketplace over the latest versions: votes and helpful share."""
    df = _latest(
        spark, data_dir, "review_date", "marketplace_id", "helpful_votes", "total_votes"
    ).select(
        F.trunc(parse_review_date("review_date"), "month").alias("month"),
        "marketplace_id",
        "helpful_votes",
        "total_votes",
    )
    agg = df.where(F.col("month").isNotNull()).groupBy("month", "marketplace_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    return agg.withColumn(
        "helpful_share", F.try_divide(F.col("helpful_votes").cast("double"), F.nullif("total_votes", F.lit(0)))
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, sketch estimates of distinct product ids and review ids."""
    df = inputs.routed(spark, data_dir)
    return approx_distinct(
        df, {"est_products": "product_id", "est_reviews": "review_id"}, by=["split"], rsd=DISTINCT_RSD
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, products holding at least 0.75% of its rows (all above 1% are found)."""
    df = inputs.routed(spark, data_dir)
    return heavy_hitters(df, "product_id", by=["split"], support=HEAVY_SUPPORT).select(
        "split", "product_id", "est_rows"
    )



def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reviews of each product that readers found most helpful, over the latest versions.

    They are ranked by the lower end of the 95% Wilson interval of the helpful share, so 40 of 50 votes
    beat 1 of 1; ties go to the smallest review id. Spark keeps three rows a product before the shuffle.
    """
    columns = ["review_id", "_c0", "ingested_at", "product_id", "helpful_votes", "total_votes", "review_headline", "review_body"]
    latest = latest_versions(inputs.reviews(spark, data_dir).select(*columns))
    voted = latest.where("product_id is not null and helpful_votes >= 1 and total_votes >= 1")
    n, z = F.col("total_votes").cast("double"), 1.96
    p = F.least(F.col("helpful_votes") / n, F.lit(1.0))
    score = (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), "review_id")
    top = voted.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where("rank <= 3")
    top = clean_texts(top, ["review_headline", "review_body"])
    return top.select("product_id", "rank", "review_id", "score", "helpful_votes", "total_votes", "review_headline", "review_body")


# Reference SQL (DuckDB) for the jobs above.
_LATEST = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY "
    "ingested_at DESC, _c0 DESC) AS rn FROM reviews WHERE review_id IS NOT NULL) WHERE rn = 1)"
)
PRODUCT_REVIEW_STATS_SQL = (
    "SELECT product_id, count(*) AS n_reviews, CAST(count(*) FILTER (WHERE vine = 'Y') AS BIGINT) AS n_vine, "
    "CAST(count(*) FILTER (WHERE verified_purchase = 'Y') AS BIGINT) AS n_verified, "
    "CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful_votes, "
    "CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS total_votes, "
    f"avg(length({_sql.clean('review_body')})) AS mean_body_len, "
    f"min({_sql.review_date()}) AS first_date, max({_sql.review_date()}) AS last_date "
    f"FROM {_LATEST} WHERE product_id IS NOT NULL GROUP BY product_id"
)
TOP_PRODUCTS_SQL = (
    "SELECT split, product_id, n_reviews, CAST(rnk AS INTEGER) AS rank FROM (SELECT split, product_id, "
    "count(*) AS n_reviews, rank() OVER (PARTITION BY split ORDER BY count(*) DESC) AS rnk FROM "
    f"(SELECT {_sql.split_of()} AS split, product_id FROM {_LATEST}) WHERE split IS NOT NULL "
    "AND product_id IS NOT NULL GROUP BY split, product_id) WHERE rnk <= 10"
)
DAILY_REVIEW_COUNTS_SQL = (
    "SELECT review_day, marketplace_id, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews "
    f"FROM (SELECT {_sql.review_date()} AS review_day, marketplace_id, review_id FROM reviews) "
    "WHERE review_day IS NOT NULL GROUP BY review_day, marketplace_id"
)
MONTHLY_HELPFULNESS_SQL = (
    "SELECT month, marketplace_id, count(*) AS n_reviews, CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) "
    "AS helpful_votes, CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS total_votes, "
    "coalesce(sum(helpful_votes), 0) / nullif(coalesce(sum(total_votes), 0), 0) AS helpful_share "
    f"FROM (SELECT CAST(date_trunc('month', {_sql.review_date()}) AS DATE) AS month, marketplace_id, "
    f"helpful_votes, total_votes FROM {_LATEST}) WHERE month IS NOT NULL GROUP BY month, marketplace_id"
)
MOST_HELPFUL_REVIEWS_SQL = (
    "SELECT product_id, CAST(rn AS INTEGER) AS rank, review_id, score, helpful_votes, total_votes, "
    f"{_sql.clean('review_headline')} AS review_headline, {_sql.clean('review_body')} AS review_body FROM ("
    "SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, review_id) AS rn FROM ("
    "SELECT *, (p + 3.8416e0 / (2 * n) - 1.96e0 * sqrt(p * (1 - p) / n + 3.8416e0 / (4 * n * n))) / (1 + 3.8416e0 / n) AS score "
    "FROM (SELECT *, CAST(total_votes AS DOUBLE) AS n, least(helpful_votes / CAST(total_votes AS DOUBLE), 1) AS p FROM ("
    "SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, _c0 DESC) AS v FROM reviews "
    "WHERE review_id IS NOT NULL) WHERE v = 1 AND product_id IS NOT NULL AND helpful_votes >= 1 AND total_votes >= 1))) "
    "WHERE rn <= 3"
)
