"""Data-quality jobs over the raw review table: audits, validation, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.dates import parse_review_date
from reviewprep.functions.flags import yes_no
from reviewprep.functions.routing import split_of_file
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.operators._stats import attach_stats
from reviewprep.operators.dedupe import dedupe_rows, latest_versions
from reviewprep.operators.history import version_history, with_previous
from reviewprep.operators.validate import quarantine, rule_columns, violation_counts
from reviewprep.plans.preprocess import FLAG_COLUMNS, TEXT_COLUMNS
from reviewprep.storage import job_dir

# Rows landing more than this many days after their review date count as late.
LATE_AFTER_DAYS = 30


def utc_date(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def flag_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and flag column, each distinct raw value with its count and its encoding.

    Rows are first counted per split and value pair, then the small counts are reshaped.
    """
    pairs = inputs.routed(spark, data_dir).groupBy("split", *FLAG_COLUMNS).agg(
        F.count(F.lit(1)).alias("__n")
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in FLAG_COLUMNS]
    )
    stacked = pairs.select("split", "__n", F.explode(entries).alias("e")).select(
        "split", "e.column_name", "e.raw_value", "__n"
    )
    return stacked.groupBy("split", "column_name", "raw_value").agg(
        F.sum("__n").cast("bigint").alias("n_rows"),
    ).withColumn("encoded", yes_no("raw_value"))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: missing, valid and malformed review dates and the range of the valid ones."""
    df = inputs.routed(spark, data_dir).select(
        "split", "review_date", parse_review_date("review_date").alias("__date")
    )
    raw = F.col("review_date")
    date = F.col("__date")
    missing = raw.isNull() | (raw == "")
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(date.isNotNull()).alias("n_valid"),
        F.count_if(~missing & date.isNull()).alias("n_malformed"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    )


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_columns(
        inputs.reviews(spark, data_dir),
        inputs.categories(spark, data_dir),
        inputs.marketplaces(spark, data_dir),
    )


def validate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per split (NULL for unrouted rows) and reason."""
    return violation_counts(_checked(spark, data_dir))


def quarantine_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking a rule, with their reasons; both outputs are written as tables.

    The bad rows go to ``quarantine`` and the passing rows to ``clean`` under the job's
    folder (Parquet, replaced on each run); the quarantined rows are returned as read back.
    """
    bad, good = quarantine(_checked(spark, data_dir))
    base = job_dir(spark, "quarantine_bad_reviews")
    bad.select("_c0", "source_file", "review_id", "reasons").write.mode("overwrite").parquet(
        f"{base}/quarantine"
    )
    good.drop("split").write.mode("overwrite").parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine")


def dedupe_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw review rows, comparing every column."""
    return dedupe_rows(inputs.reviews(spark, data_dir))


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each review id (greatest ingested_at, then _c0)."""
    return latest_versions(inputs.reviews(spark, data_dir))


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each review id: when it was valid, votes gained, whether the body changed.

    Bodies are compared by a hash of 128 bits, so no text is shuffled. The table as of any moment is
    given by :func:`reviewprep.operators.history.as_of`.
    """
    body = F.md5(F.col("review_body").cast("binary")).alias("body")
    rows = inputs.reviews(spark, data_dir).select("review_id", "_c0", "ingested_at", F.col("total_votes").cast("long"), body)
    history = with_previous(with_previous(version_history(rows), "total_votes"), "body")
    return history.select(
        "review_id",
        "version",
        "_c0",
        "valid_from",
        "valid_to",
        (F.col("total_votes") - F.col("previous_total_votes")).alias("votes_gained"),
        F.when(F.col("version") > 1, ~F.col("body").eqNullSafe(F.col("previous_body"))).alias("body_changed"),
    )


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """One row for each distinct row of ``df``, texts hashed, with its multiplicity ``__n``.

    Texts are compared by a 64-bit hash, beside all other columns as they are, so none is shuffled.
    """
    columns = [F.xxhash64(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in df.columns]
    return df.select(*columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard file: its split, rows, distinct rows and first and last landing time.

    Identical rows are collapsed first, keeping their multiplicity, so one aggregation over
    the collapsed rows gives both row counts.
    """
    collapsed = distinct_row_counts(inputs.reviews(spark, data_dir))
    return collapsed.groupBy("source_file").agg(
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).select(
        "source_file",
        split_of_file("source_file").alias("split"),
        "n_rows",
        "n_distinct",
        "first_ingested_at",
        "last_ingested_at",
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and UTC landing month: rows, late rows (> 30 days), early rows, max delay."""
    df = inputs.routed(spark, data_dir)
    date = parse_review_date("review_date")
    landed = utc_date("ingested_at")
    df = df.select(
        "split",
        F.trunc(landed, "month").alias("landing_month"),
        F.datediff(landed, date).alias("delay_days"),
    ).where(F.col("delay_days").isNotNull())
    return df.groupBy("split", "landing_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay_days") > LATE_AFTER_DAYS).alias("n_late"),
        F.count_if(F.col("delay_days") < 0).alias("n_early"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def repeat_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, distinct rows, review ids, re-delivered ids and rows without an id.

    Identical rows are collapsed once (with their count); every figure is derived from the
    collapsed rows and then from per-id counts, so no step handles a group of raw rows.
    """
    collapsed = distinct_row_counts(inputs.routed(spark, data_dir))
    per_split = collapsed.groupBy("split").agg(
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sum(F.when(F.col("review_id").isNull(), F.col("__n")).otherwise(0))
        .cast("bigint")
        .alias("n_null_review_id"),
    )
    per_id = (
        collapsed.where(F.col("review_id").isNotNull())
        .groupBy("split", "review_id")
        .agg(F.count(F.lit(1)).alias("__versions"))
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n_review_ids"),
            F.count_if(F.col("__versions") >= 2).alias("n_redelivered"),
        )
    )
    out = attach_stats(per_split, per_id, by=["split"])
    return out.select(
        "split",
        "n_rows",
        "n_distinct_rows",
        F.coalesce("n_review_ids", F.lit(0)).cast("bigint").alias("n_review_ids"),
        F.coalesce("n_redelivered", F.lit(0)).cast("bigint").alias("n_redelivered"),
        "n_null_review_id",
    )


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids and product ids found in more than one split, with those splits.

    Rows are counted per (kind, value, split) before the per-value grouping, so a product
    holding a large share of the table is reduced map-side.
    """
    df = inputs.routed(spark, data_dir)
    entries = F.array(
        F.struct(F.lit("review_id").alias("kind"), F.col("review_id").alias("value")),
        F.struct(F.lit("product_id").alias("kind"), F.col("product_id").alias("value")),
    )
    counts = (
        df.select("split", F.explode(entries).alias("e"))
        .select("split", "e.kind", "e.value")
        .where(F.col("value").isNotNull())
        .groupBy("kind", "value", "split")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_value = counts.groupBy("kind", "value").agg(
        F.array_sort(F.collect_list("split")).alias("splits"),
        F.sum("__n").cast("bigint").alias("n_rows"),
    )
    return per_value.where(F.size("splits") >= 2)


def product_parent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose reviews name two or more product families, with the usual one."""
    df = inputs.reviews(spark, data_dir).where(F.col("product_id").isNotNull())
    pairs = df.groupBy("product_id", "product_parent").agg(F.count(F.lit(1)).alias("__n"))
    parent = F.col("product_parent")
    # The smallest (-count, value) pair is the most frequent family, the smallest on ties.
    best = F.min(F.when(parent.isNotNull(), F.struct((-F.col("__n")).alias("neg"), parent.alias("v"))))
    per_product = pairs.groupBy("product_id").agg(
        F.count(parent).cast("int").alias("n_parents"),
        F.array_sort(F.collect_list(parent)).alias("parents"),
        best["v"].alias("mode_parent"),
        F.sum(F.when(parent.isNull(), F.col("__n")).otherwise(0)).cast("bigint").alias("n_null_parent"),
    )
    return per_product.where(F.col("n_parents") >= 2)


# Reference SQL (DuckDB) for the jobs above.
_UTC_DAY = "CAST(timezone('UTC', ingested_at) AS DATE)"
FLAG_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT split, '{c}' AS column_name, {c} AS raw_value, count(*) AS n_rows, "
    f"{_sql.yes_no(c)} AS encoded FROM {_sql.ROUTED} GROUP BY split, {c}"
    for c in FLAG_COLUMNS
)
DATE_FORMAT_AUDIT_SQL = (
    "SELECT split, count(*) AS n_rows, "
    "CAST(count(*) FILTER (WHERE review_date IS NULL OR review_date = '') AS BIGINT) AS n_missing, "
    "CAST(count(*) FILTER (WHERE d IS NOT NULL) AS BIGINT) AS n_valid, "
    "CAST(count(*) FILTER (WHERE NOT (review_date IS NULL OR review_date = '') AND d IS NULL) AS BIGINT) "
    "AS n_malformed, min(d) AS min_date, max(d) AS max_date "
    f"FROM (SELECT split, review_date, {_sql.review_date()} AS d FROM {_sql.ROUTED}) GROUP BY split"
)
_REASONS = (
    f"SELECT _c0, source_file, review_id, {_sql.split_of()} AS split, list_sort(list_filter([" 
    "CASE WHEN review_date IS NOT NULL AND review_date <> '' AND "
    f"{_sql.review_date()} IS NULL THEN 'bad_date' END, "
    "CASE WHEN (vine IS NOT NULL AND vine NOT IN ('', 'Y', 'N')) OR (verified_purchase IS NOT NULL "
    "AND verified_purchase NOT IN ('', 'Y', 'N')) THEN 'bad_flag' END, "
    "CASE WHEN review_date IS NULL OR review_date = '' THEN 'missing_date' END, "
    "CASE WHEN product_id IS NULL THEN 'missing_product' END, "
    "CASE WHEN product_category_id IS NOT NULL AND product_category_id NOT IN "
    f"(SELECT id FROM {_sql.CATEGORY_LOOKUP}) THEN 'unknown_category' END, "
    "CASE WHEN marketplace_id IS NOT NULL AND marketplace_id NOT IN "
    f"(SELECT id FROM {_sql.MARKETPLACE_LOOKUP}) THEN 'unknown_marketplace' END, "
    f"CASE WHEN {_sql.split_of()} IS NULL THEN 'unrouted' END], lambda x: x IS NOT NULL)) AS reasons "
    "FROM reviews"
)
VALIDATE_REVIEW_ROWS_SQL = (
    f"SELECT split, reason, count(*) AS n_rows FROM (SELECT split, unnest(reasons) AS reason "
    f"FROM ({_REASONS})) GROUP BY split, reason"
)
QUARANTINE_BAD_REVIEWS_SQL = (
    f"SELECT _c0, source_file, review_id, reasons FROM ({_REASONS}) WHERE len(reasons) > 0"
)
DEDUPE_REVIEW_ROWS_SQL = "SELECT DISTINCT * FROM reviews"
LATEST_REVIEW_VERSIONS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY "
    "ingested_at DESC, _c0 DESC) AS rn FROM reviews WHERE review_id IS NOT NULL) WHERE rn = 1"
)
REVIEW_VERSION_HISTORY_SQL = (
    "SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, _c0, ingested_at AS valid_from, "
    "lead(ingested_at) OVER w AS valid_to, CAST(total_votes AS BIGINT) - lag(total_votes) OVER w AS votes_gained, "
    "CASE WHEN row_number() OVER w > 1 THEN review_body IS DISTINCT FROM lag(review_body) OVER w END AS body_changed "
    "FROM (SELECT DISTINCT ON (_c0) * FROM reviews WHERE review_id IS NOT NULL) "
    "WINDOW w AS (PARTITION BY review_id ORDER BY ingested_at, _c0)"
)
SHARD_INVENTORY_SQL = (
    f"SELECT a.source_file, {_sql.split_of('a.source_file')} AS split, a.n_rows, b.n_distinct, "
    "a.first_ingested_at, a.last_ingested_at FROM (SELECT source_file, count(*) AS n_rows, "
    "min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at FROM reviews "
    "GROUP BY source_file) a JOIN (SELECT source_file, count(*) AS n_distinct FROM "
    "(SELECT DISTINCT * FROM reviews) GROUP BY source_file) b ON a.source_file = b.source_file"
)
LATE_ARRIVAL_REPORT_SQL = (
    "SELECT split, landing_month, count(*) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE delay > {LATE_AFTER_DAYS}) AS BIGINT) AS n_late, "
    "CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS n_early, CAST(max(delay) AS INTEGER) AS max_delay_days "
    f"FROM (SELECT split, CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS landing_month, "
    f"{_UTC_DAY} - {_sql.review_date()} AS delay FROM {_sql.ROUTED}) WHERE delay IS NOT NULL "
    "GROUP BY split, landing_month"
)
REPEAT_DELIVERY_REPORT_SQL = (
    "SELECT a.split, a.n_rows, b.n_distinct_rows, coalesce(c.n_review_ids, 0) AS n_review_ids, "
    "coalesce(c.n_redelivered, 0) AS n_redelivered, a.n_null_review_id FROM "
    "(SELECT split, count(*) AS n_rows, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) "
    f"AS n_null_review_id FROM {_sql.ROUTED} GROUP BY split) a "
    f"JOIN (SELECT split, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM {_sql.ROUTED}) "
    "GROUP BY split) b ON a.split = b.split LEFT JOIN (SELECT split, count(*) AS n_review_ids, "
    "CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS n_redelivered FROM (SELECT split, review_id, "
    f"count(*) AS v FROM (SELECT DISTINCT * FROM {_sql.ROUTED}) WHERE review_id IS NOT NULL "
    "GROUP BY split, review_id) GROUP BY split) c ON a.split = c.split"
)
SPLIT_LEAKAGE_REPORT_SQL = (
    "SELECT kind, value, list_sort(list_distinct(list(split))) AS splits, count(*) AS n_rows FROM ("
    f"SELECT 'review_id' AS kind, review_id AS value, split FROM {_sql.ROUTED} WHERE review_id IS NOT NULL "
    f"UNION ALL SELECT 'product_id', product_id, split FROM {_sql.ROUTED} WHERE product_id IS NOT NULL) "
    "GROUP BY kind, value HAVING count(DISTINCT split) >= 2"
)
PRODUCT_PARENT_CONFLICTS_SQL = (
    "SELECT p.product_id, CAST(count(DISTINCT p.product_parent) AS INTEGER) AS n_parents, "
    "list_sort(list_distinct(list(p.product_parent))) AS parents, any_value(g.v) AS mode_parent, "
    "CAST(count(*) FILTER (WHERE p.product_parent IS NULL) AS BIGINT) AS n_null_parent "
    f"FROM reviews p LEFT JOIN {_sql.mode_of('reviews', 'product_parent', 'product_id')} g "
    "ON g.product_id = p.product_id WHERE p.product_id IS NOT NULL GROUP BY p.product_id "
    "HAVING count(DISTINCT p.product_parent) >= 2"
)
