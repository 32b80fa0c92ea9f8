"""Jobs that prepare, explain and watch over the helpfulness classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.functions.dates import day_of_week
from reviewprep.functions.routing import SPLITS, split_of_file
from reviewprep.functions.text import clean_text
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.jobs.preprocess import FIT_ON_TRAIN_KEEP_UNKNOWN_KEYS_SQL, FIT_ON_TRAIN_PREPROCESS_SQL
from reviewprep.jobs.quality import utc_date
from reviewprep.ml import helpfulness
from reviewprep.operators._stats import attach_stats
from reviewprep.operators.dedupe import latest_versions
from reviewprep.operators.drift import distribution_distances
from reviewprep.operators.features import encode_yes_no
from reviewprep.operators.history import totals_before
from reviewprep.operators.resplit import deal_groups, linked_groups
from reviewprep.operators.skew import salted_join
from reviewprep.plans.preprocess import FLAG_COLUMNS, LENGTH_COLUMNS, TRAIN, WEEKDAY, preprocess_without_texts
from reviewprep.sources.sinks import write_shards
from reviewprep.storage import run_dir, stored

WORD = r"[\p{L}\p{N}]+"


def product_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each routed review, what other reviews had said of its product when it landed.

    Columns: split, _c0, product_id, prior_reviews, prior_helpful_votes, prior_total_votes and
    prior_helpful_share (of the labelled ones; NULL without any). Later rows and votes change nothing.
    """
    helpful = helpfulness.helpful_label()
    rows = inputs.reviews(spark, data_dir).select(
        split_of_file("source_file").alias("split"),
        "_c0",
        "review_id",
        "product_id",
        "ingested_at",
        F.lit(1).alias("reviews"),
        "helpful_votes",
        "total_votes",
        helpful.alias("helpful"),
        helpful.isNotNull().alias("labelled"),
    )
    measures = ["reviews", "helpful_votes", "total_votes", "helpful", "labelled"]
    found = totals_before(rows, "product_id", measures).where(F.col("split").isNotNull())
    share = F.try_divide("prior_helpful", "prior_labelled").alias("prior_helpful_share")
    return found.select("split", "_c0", "product_id", *[f"prior_{m}" for m in measures[:3]], share)


def helpful_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the labelled train reviews with how many helpful and other reviews have it.

    Reviews count in their latest version and once per word. Columns: word, n_helpful, n_other and
    chi_squared, which grows with how strongly the word and the label go together.
    """
    order = ("review_id", "ingested_at", "_c0")
    rows = inputs.reviews(spark, data_dir).withColumns({"split": split_of_file("source_file"), "helpful": helpfulness.helpful_label()})
    used = (F.col("split") == TRAIN) & F.col("helpful").isNotNull()
    found = [F.regexp_extract_all(F.coalesce(clean_text(c), F.lit("")), F.lit(WORD), F.lit(0)) for c in LENGTH_COLUMNS]
    words = F.when(used, F.array_distinct(F.transform(F.concat(*found), F.lower))).alias("words")
    n_helpful, n_other = F.count_if(F.col("helpful") == 1), F.count_if(F.col("helpful") == 0)
    # The totals need no text, so they are taken in a pass of their own.
    totals = latest_versions(rows.select(*order, "split", "helpful")).where(used).agg(n_helpful.alias("__helpful"), n_other.alias("__other"))
    latest = latest_versions(rows.select(*order, "split", "helpful", words)).where(used)
    counts = latest.select("helpful", F.explode("words").alias("word")).groupBy("word").agg(n_helpful.alias("n_helpful"), n_other.alias("n_other"))
    a, b, all_a, all_b = (F.col(c).cast("double") for c in ("n_helpful", "n_other", "__helpful", "__other"))
    c, d = all_a - a, all_b - b
    chi_squared = F.try_divide((all_a + all_b) * F.pow(a * d - b * c, F.lit(2)), (a + b) * (c + d) * all_a * all_b)
    return attach_stats(counts, totals, by=()).select("word", "n_helpful", "n_other", chi_squared.alias("chi_squared"))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the reviews landed in a month has moved from the train rows.

    Test and validation rows are taken together. Columns: landing_month, feature, n_rows, distance (see
    :func:`reviewprep.operators.drift.distribution_distances`; lengths are compared as ordered values).
    """
    tables = inputs.routed(spark, data_dir), inputs.categories(spark, data_dir), inputs.marketplaces(spark, data_dir)
    rows = preprocess_without_texts(*tables, fit_on_train=True, keep=("ingested_at",))
    month = F.when(F.col("split") != TRAIN, F.trunc(utc_date("ingested_at"), "month")).alias("landing_month")
    features = (*helpfulness.CATEGORICAL_FEATURES, *helpfulness.NUMERIC_FEATURES)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    values = rows.select(month, F.inline(entries))
    return distribution_distances(values, "landing_month", F.col("feature").endswith("_length"))


def helpfulness_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, a classifier trained on the labelled reviews of all earlier years and tested on it.

    Only reviews that first landed in the year are judged. Columns: year, n_train, n_test, accuracy,
    log_loss, baseline_log_loss.
    """
    label = helpfulness.helpful_label()
    length = lambda c: F.when(label.isNotNull(), F.coalesce(F.length(clean_text(c)), F.lit(0))).alias(f"{c}_length")
    keys = [c for c in helpfulness.CATEGORICAL_FEATURES if c != WEEKDAY]
    rows = encode_yes_no(inputs.reviews(spark, data_dir), FLAG_COLUMNS).select(
        "_c0",
        "review_id",
        F.year(utc_date("ingested_at")).alias("year"),
        label.alias(helpfulness.LABEL),
        day_of_week("review_date").alias(WEEKDAY),
        *keys,
        *FLAG_COLUMNS,
        *[length(c) for c in LENGTH_COLUMNS],
    )
    versions = Window.partitionBy("review_id", F.when(F.col("review_id").isNull(), F.col("_c0")))
    rows = rows.dropDuplicates(["_c0"]).withColumn("is_new", F.col("year") == F.min("year").over(versions))
    labelled = stored(rows.where(F.col(helpfulness.LABEL).isNotNull()), "backtest-rows")
    schema = "year int, n_train long, n_test long, accuracy double, log_loss double, baseline_log_loss double"
    return spark.createDataFrame(helpfulness.backtest(labelled), schema)


def resplit_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all routed reviews anew so that no product and no review is in two splits.

    The raw rows are also written as shards of their new split, in a new folder under the shared folder.
    Columns: split (the new one), _c0, former_split, group_id (the smallest _c0 of the rows that must
    stay together). Splits keep their sizes but for less than a group.
    """
    return resplit(inputs.routed(spark, data_dir), f"{run_dir(spark, 'resplit_without_leakage')}/shards")


def resplit(routed: DataFrame, output_dir: str) -> DataFrame:
    """:func:`resplit_without_leakage` for any routed rows, with shards in the new folder ``output_dir``."""
    rows = routed.select("_c0", "product_id", "review_id", F.col("split").alias("former_split"))
    grouped = stored(linked_groups(rows, ["product_id", "review_id"]), "grouped-rows")
    targets = dict.fromkeys(SPLITS, 0) | {r.former_split: r["count"] for r in grouped.groupBy("former_split").count().collect()}
    dealt = deal_groups(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")), targets)
    dealt = dealt.select(F.col("group_id").alias("__group"), "split")
    found = stored(salted_join(grouped, dealt, "group_id", "__group").select("split", "_c0", "former_split", "group_id"), "dealt-rows")
    new = found.select("_c0", "split").distinct()
    write_shards(routed.drop("split").join(new, "_c0").select("split", *[c for c in routed.columns if c != "split"]), output_dir)
    return found


# Reference SQL (DuckDB) for the jobs above.
_HELPFUL = (
    "CASE WHEN total_votes >= 1 AND helpful_votes IS NOT NULL THEN "
    "CAST(2 * CAST(helpful_votes AS BIGINT) >= total_votes AS INTEGER) END"
)
HELPFULNESS_DATASET_SQL = (
    f"SELECT f.*, r.review_id, r.helpful FROM ({FIT_ON_TRAIN_KEEP_UNKNOWN_KEYS_SQL}) f JOIN (SELECT DISTINCT _c0, "
    f"nullif(review_id, '') AS review_id, {_HELPFUL} AS helpful FROM reviews) r ON r._c0 = f._c0"
)
PRODUCT_HISTORY_FEATURES_SQL = (
    f"WITH versions AS (SELECT review_id, product_id, helpful_votes, total_votes, {_HELPFUL} AS helpful, ingested_at AS valid_from, "
    "lead(ingested_at) OVER (PARTITION BY review_id ORDER BY ingested_at, _c0) AS valid_to "
    "FROM (SELECT DISTINCT ON (_c0) * FROM reviews WHERE review_id IS NOT NULL)), "
    f"numbered AS (SELECT row_number() OVER () AS i, * FROM {_sql.ROUTED}) "
    "SELECT r.split, r._c0, r.product_id, count(v.review_id) AS prior_reviews, "
    "CAST(coalesce(sum(v.helpful_votes), 0) AS BIGINT) AS prior_helpful_votes, "
    "CAST(coalesce(sum(v.total_votes), 0) AS BIGINT) AS prior_total_votes, avg(v.helpful) AS prior_helpful_share "
    "FROM numbered r LEFT JOIN versions v ON v.product_id = r.product_id AND v.valid_from < r.ingested_at "
    "AND (v.valid_to IS NULL OR v.valid_to >= r.ingested_at) AND v.review_id IS DISTINCT FROM r.review_id "
    "GROUP BY r.i, r.split, r._c0, r.product_id"
)
HELPFUL_WORDS_SQL = (
    f"WITH latest AS (SELECT *, {_HELPFUL} AS helpful FROM (SELECT *, row_number() OVER (PARTITION BY review_id "
    "ORDER BY ingested_at DESC, _c0 DESC) AS rn FROM reviews WHERE review_id IS NOT NULL) "
    f"WHERE rn = 1 AND {_sql.split_of()} = 'train'), "
    "found AS (SELECT helpful, unnest(list_distinct(list_transform(regexp_extract_all("
    f"coalesce({_sql.clean('review_headline')}, '') || ' ' || coalesce({_sql.clean('review_body')}, ''), '{WORD}'), "
    "lambda w: lower(w)))) AS word FROM latest WHERE helpful IS NOT NULL), "
    "counts AS (SELECT word, count(*) FILTER (WHERE helpful = 1) AS a, count(*) FILTER (WHERE helpful = 0) AS b FROM found GROUP BY word), "
    "totals AS (SELECT count(*) FILTER (WHERE helpful = 1) AS h, count(*) FILTER (WHERE helpful = 0) AS o FROM latest) "
    "SELECT word, a AS n_helpful, b AS n_other, (h + o) * pow(CAST(a AS DOUBLE) * (o - b) - CAST(b AS DOUBLE) * (h - a), 2) "
    "/ nullif(CAST(a + b AS DOUBLE) * (h + o - a - b) * h * o, 0) AS chi_squared FROM counts, totals"
)
_DRIFT_FEATURES = (*helpfulness.CATEGORICAL_FEATURES, *helpfulness.NUMERIC_FEATURES)
FEATURE_DRIFT_BY_MONTH_SQL = (
    f"WITH features AS ({FIT_ON_TRAIN_PREPROCESS_SQL}), landed AS (SELECT DISTINCT _c0, ingested_at FROM reviews), "
    "rows AS (SELECT f.*, CASE WHEN split <> 'train' THEN CAST(date_trunc('month', timezone('UTC', l.ingested_at)) AS DATE) END AS m "
    "FROM features f JOIN landed l ON l._c0 = f._c0), vals AS ("
    + " UNION ALL ".join(f"SELECT m, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM rows" for c in _DRIFT_FEATURES)
    + "), points AS (SELECT DISTINCT feature, v FROM vals WHERE v IS NOT NULL), "
    "months AS (SELECT m, feature, count(v) AS n FROM vals WHERE m IS NOT NULL GROUP BY m, feature), "
    "train AS (SELECT feature, count(v) AS n FROM vals WHERE m IS NULL GROUP BY feature), "
    "grid AS (SELECT g.m, g.feature, p.v, g.n, t.n AS tn, "
    "coalesce(a.n, 0) AS c, coalesce(b.n, 0) AS tc FROM months g JOIN train t USING (feature) JOIN points p USING (feature) "
    "LEFT JOIN (SELECT m, feature, v, count(*) AS n FROM vals GROUP BY ALL) a ON a.m = g.m AND a.feature = g.feature AND a.v = p.v "
    "LEFT JOIN (SELECT feature, v, count(*) AS n FROM vals WHERE m IS NULL GROUP BY ALL) b ON b.feature = g.feature AND b.v = p.v), "
    "shares AS (SELECT *, sum(c) OVER w / nullif(n, 0) - sum(tc) OVER w / nullif(tn, 0) AS gap, "
    "c / nullif(n, 0) - tc / nullif(tn, 0) AS diff FROM grid WINDOW w AS (PARTITION BY m, feature ORDER BY v)) "
    "SELECT g.m AS landing_month, g.feature, g.n AS n_rows, CASE WHEN g.feature LIKE '%_length' THEN max(abs(s.gap)) "
    "ELSE sum(abs(s.diff)) / 2 END AS distance FROM months g LEFT JOIN shares s ON s.m = g.m AND s.feature = g.feature "
    "GROUP BY g.m, g.feature, g.n"
)
