"""The preprocessing job over the review table, its variants and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.operators._stats import attach_stats
from reviewprep.operators.features import ratio
from reviewprep.operators.lookup import key_known, lookup_join
from reviewprep.operators.missing import empty_to_null, impute_mode
from reviewprep.functions.dates import day_of_week
from reviewprep.functions.routing import split_of_file
from reviewprep.functions.text import cleans_to_empty
from reviewprep.plans.preprocess import (
    MODE_COLUMNS,
    TEXT_COLUMNS,
    TRAIN,
    UNDEFINED_MARKETPLACE,
    drop_incomplete_train,
    incomplete_after_cleaning,
    initial_stage,
    join_lookups,
    missing_policy,
    preprocess,
    preprocess_without_texts,
)


def preprocess_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-split feature table (split plus the twelve feature columns).

    The cleaned rows are checkpointed to the shared folder, so texts are cleaned once.
    """
    return preprocess(
        inputs.routed(spark, data_dir),
        inputs.categories(spark, data_dir),
        inputs.marketplaces(spark, data_dir),
        checkpoint=True,
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed output schema of the preprocessing, in its fixed column order."""
    return preprocess_table(spark, data_dir)


def fit_on_train_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing with every mode and percentile fitted on train and applied to all splits."""
    return preprocess(
        inputs.routed(spark, data_dir),
        inputs.categories(spark, data_dir),
        inputs.marketplaces(spark, data_dir),
        fit_on_train=True,
        checkpoint=True,
    )


def preprocess_keep_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing that keeps rows with NULL or unknown lookup keys and adds both names."""
    return preprocess(
        inputs.routed(spark, data_dir),
        inputs.categories(spark, data_dir),
        inputs.marketplaces(spark, data_dir),
        keep_unknown_keys=True,
        checkpoint=True,
    )


def split_missing_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows after the split-dependent policy: train drops, test and validation impute."""
    routed = drop_incomplete_train(inputs.routed(spark, data_dir))
    df = missing_policy(initial_stage(routed), drop=False)
    return df.select(
        "split",
        "_c0",
        "product_title",
        "review_headline",
        "review_body",
        "review_date",
        "marketplace_id",
        "product_category_id",
        "verified_purchase",
        "vine",
    )


def train_weekday_body_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each usable training review: its weekday and its body length over the 95th percentile.

    Train rows are cleaned, rows lacking a title, body or date are dropped and rows with unknown
    keys are joined away; the weekday is not filled.
    """
    train = inputs.routed(spark, data_dir).where(F.col("split") == TRAIN)
    df = initial_stage(drop_incomplete_train(train))
    df = join_lookups(df, inputs.categories(spark, data_dir), inputs.marketplaces(spark, data_dir))
    df = df.withColumn("review_date_day_of_week", day_of_week("review_date"))
    p = df.agg(F.percentile(F.length("review_body"), F.lit(0.95)).alias("__p"))
    df = attach_stats(df, p, by=())
    return df.select(
        "_c0",
        "review_date_day_of_week",
        ratio(F.length("review_body"), F.col("__p")).alias("review_body_length"),
    )


def features_without_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-split feature table without its three texts."""
    return preprocess_without_texts(
        inputs.routed(spark, data_dir),
        inputs.categories(spark, data_dir),
        inputs.marketplaces(spark, data_dir),
    )


def category_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed reviews per split and category name, with their mean relative body length."""
    features = features_without_texts(spark, data_dir)
    named = lookup_join(features, inputs.categories(spark, data_dir), "product_category_id")
    return named.groupBy("split", "product_category").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("vine").cast("bigint").alias("n_vine"),
        F.avg("review_body_length").alias("mean_body_ratio"),
    )


def reviews_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed reviews per split, marketplace and weekday."""
    return (
        features_without_texts(spark, data_dir)
        .groupBy("split", "marketplace_id", "review_date_day_of_week")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.avg("review_body_length").alias("mean_body_ratio"),
            F.sum("verified_purchase").cast("bigint").alias("n_verified"),
        )
    )


# Checkpoints of the per-stage report, in order.
STAGES = ("initial", "after_cleaning", "after_joining", "after_marketplace")
NAME_COLUMNS = ("product_category", "marketplace")


def missing_report_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value counts per split and column at four checkpoints of the preprocessing.

    One pass: each cleaned row carries its values as of the first checkpoint and as filled
    afterwards, whether the train drop removes it, and whether both lookup keys are known
    (left joins that keep every row); a single aggregation then counts every checkpoint and
    column, and only that small result is reshaped.
    """
    # Only whether a text is missing counts, so texts that survive cleaning need not be cleaned.
    survives = {c: F.when(~cleans_to_empty(F.col(c)), F.lit("text")) for c in TEXT_COLUMNS}
    initial = empty_to_null(inputs.routed(spark, data_dir).withColumns(survives))
    columns = [c for c in initial.columns if c != "split"]
    df = initial.select("split", *columns, *[F.col(c).alias(f"__init_{c}") for c in columns])
    outside_train = F.col("split") != TRAIN
    df = impute_mode(df, MODE_COLUMNS, by=["split"], where=outside_train, fit=df.where(outside_train))
    dropped = (F.col("split") == TRAIN) & (
        F.col("product_title").isNull() | F.col("review_body").isNull() | F.col("review_date").isNull()
    )
    df = df.withColumn("__kept", ~dropped)
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS})
    df = key_known(df, inputs.categories(spark, data_dir), "product_category_id", "__cat")
    df = key_known(df, inputs.marketplaces(spark, data_dir), "marketplace_id", "__mkt")
    df = lookup_join(df, inputs.categories(spark, data_dir), "product_category_id", how="left")
    df = lookup_join(df, inputs.marketplaces(spark, data_dir), "marketplace_id", how="left")
    kept, joined = F.col("__kept"), F.col("__kept") & F.col("__cat") & F.col("__mkt")
    filled_name = F.coalesce(F.nullif("marketplace", F.lit("")), F.lit(UNDEFINED_MARKETPLACE))
    aggs = [
        F.count(F.lit(1)).alias("r__initial"),
        F.count_if(kept).alias("r__after_cleaning"),
        F.count_if(joined).alias("r__after_joining"),
    ]
    for c in columns:
        aggs += [
            F.count_if(F.col(f"__init_{c}").isNull()).alias(f"m__initial__{c}"),
            F.count_if(kept & F.col(c).isNull()).alias(f"m__after_cleaning__{c}"),
            F.count_if(joined & F.col(c).isNull()).alias(f"m__after_joining__{c}"),
        ]
    for c in NAME_COLUMNS:
        aggs.append(F.count_if(joined & F.col(c).isNull()).alias(f"m__after_joining__{c}"))
    aggs.append(F.count_if(joined & filled_name.isNull()).alias("m__after_marketplace__marketplace"))
    wide = df.groupBy("split").agg(*aggs)

    def entry(stage: str, rows: str, column: str, missing: str) -> F.Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(column).alias("column_name"),
            F.col(missing).cast("bigint").alias("n_missing"),
            F.col(rows).cast("bigint").alias("n_rows"),
        )

    entries = []
    for stage in STAGES:
        rows = "r__after_joining" if stage == "after_marketplace" else f"r__{stage}"
        stage_columns = [*columns, *(NAME_COLUMNS if stage in STAGES[2:] else ())]
        for c in stage_columns:
            source = "after_joining" if stage == "after_marketplace" else stage
            if stage == "after_marketplace" and c == "marketplace":
                source = "after_marketplace"
            entries.append(entry(stage, rows, c, f"m__{source}__{c}"))
    return wide.select("split", F.explode(F.array(*entries)).alias("e")).select(
        "e.stage", "split", "e.column_name", "e.n_missing", "e.n_rows"
    )


def row_loss_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept per split after each row-removing step of the preprocessing.

    One pass: every row is flagged (dropped in train, category known, marketplace known) after
    the same imputation the preprocessing applies, and the flags are counted per split.
    """
    raw = inputs.reviews(spark, data_dir)
    unrouted = (
        raw.where(split_of_file("source_file").isNull())
        .agg(F.count(F.lit(1)).alias("n_unrouted"))
    )
    df = inputs.routed(spark, data_dir).select(
        "split", "product_title", "review_body", "review_date", *MODE_COLUMNS
    )
    df = df.withColumn("__incomplete", incomplete_after_cleaning())
    df = empty_to_null(df, ["verified_purchase", "vine"])
    outside_train = F.col("split") != TRAIN
    df = impute_mode(df, MODE_COLUMNS, by=["split"], where=outside_train, fit=df.where(outside_train))
    df = df.withColumn("__kept", ~((F.col("split") == TRAIN) & F.col("__incomplete")))
    df = key_known(df, inputs.categories(spark, data_dir), "product_category_id", "__cat")
    df = key_known(df, inputs.marketplaces(spark, data_dir), "marketplace_id", "__mkt")
    counts = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.count_if("__kept").alias("n_after_drop"),
        F.count_if(F.col("__kept") & F.col("__cat")).alias("n_after_category"),
        F.count_if(F.col("__kept") & F.col("__cat") & F.col("__mkt")).alias("n_output"),
    )
    out = attach_stats(counts, unrouted, by=())
    return out.select(
        "split",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_loaded", "n_after_drop", "n_after_category", "n_output")],
        F.coalesce(F.col("n_unrouted"), F.lit(0)).cast("bigint").alias("n_unrouted"),
    )


def _preprocess_sql(
    fit_on_train: bool = False, keep_unknown: bool = False, stage: str = "features"
) -> str:
    """DuckDB SQL restating the preprocessing, for comparison in tests."""
    texts = ", ".join(
        f"nullif({_sql.clean(c)}, '') AS {c}"
        for c in ("product_title", "review_headline", "review_body")
    )
    r1 = (
        "SELECT split, _c0, nullif(product_id, '') AS product_id, " + texts + ", "
        "nullif(vine, '') AS vine, nullif(verified_purchase, '') AS verified_purchase, "
        "nullif(review_date, '') AS review_date, marketplace_id, product_category_id "
        f"FROM {_sql.ROUTED}"
    )
    if fit_on_train:
        fit, key, on = "(SELECT 1 AS k, * FROM r1 WHERE split = 'train')", "k", "m{i}.k = 1"
    else:
        fit, key, on = "(SELECT * FROM r1 WHERE split <> 'train')", "split", "m{i}.split = r1.split"
    modes = ", ".join(f"m{i} AS {_sql.mode_of(fit, c, key)}" for i, c in enumerate(MODE_COLUMNS))
    filled = ", ".join(
        f"CASE WHEN r1.split <> 'train' THEN coalesce(r1.{c}, m{i}.v) ELSE r1.{c} END AS {c}"
        for i, c in enumerate(MODE_COLUMNS)
    )
    joins = " ".join(
        f"LEFT JOIN m{i} ON " + on.format(i=i) for i in range(len(MODE_COLUMNS))
    )
    r2 = (
        "SELECT r1.split, r1._c0, r1.product_id, r1.product_title, r1.review_headline, "
        f"r1.review_body, r1.review_date, {filled} FROM r1 {joins}"
    )
    r3 = (
        "SELECT * REPLACE (coalesce(product_title, '') AS product_title, "
        "coalesce(review_headline, '') AS review_headline, coalesce(review_body, '') AS review_body) "
        "FROM r2 WHERE NOT (split = 'train' AND (product_title IS NULL OR review_body IS NULL "
        "OR review_date IS NULL))"
    )
    how = "LEFT JOIN" if keep_unknown else "JOIN"
    r4 = (
        "SELECT r3.*, c.product_category, coalesce(nullif(m.marketplace, ''), 'UNDEFINED') AS marketplace "
        f"FROM r3 {how} {_sql.CATEGORY_LOOKUP} c ON c.id = r3.product_category_id "
        f"{how} {_sql.MARKETPLACE_LOOKUP} m ON m.id = r3.marketplace_id"
    )
    r5 = (
        f"SELECT *, {_sql.weekday()} AS w, length(review_headline) AS nh, length(review_body) AS nb "
        "FROM r4"
    )
    if fit_on_train:
        stats_src, skey, son = "(SELECT 1 AS k, * FROM r5 WHERE split = 'train')", "k", "s.k = 1"
    else:
        stats_src, skey, son = "r5", "split", "s.split = r5.split"
    stats = (
        f"SELECT q.{skey}, wm.v AS wmode, q.ph, q.pb FROM (SELECT {skey}, "
        f"quantile_cont(nh, 0.95) AS ph, quantile_cont(nb, 0.95) AS pb FROM {stats_src} "
        f"GROUP BY {skey}) q LEFT JOIN {_sql.mode_of(stats_src, 'w', skey)} wm ON wm.{skey} = q.{skey}"
    )
    extra = ", r5.product_category, r5.marketplace" if keep_unknown else ""
    final = (
        "SELECT r5.split, r5._c0, r5.product_id, r5.product_title, r5.review_headline, "
        "r5.review_body, r5.marketplace_id, r5.product_category_id, "
        f"{_sql.yes_no('r5.verified_purchase')} AS verified_purchase, {_sql.yes_no('r5.vine')} AS vine, "
        "CAST(coalesce(r5.w, s.wmode) AS INTEGER) AS review_date_day_of_week, "
        "CASE WHEN s.ph = 0 THEN NULL WHEN r5.nh > s.ph THEN 1.0 ELSE r5.nh / nullif(s.ph, 0) END AS review_headline_length, "
        "CASE WHEN s.pb = 0 THEN NULL WHEN r5.nb > s.pb THEN 1.0 ELSE r5.nb / nullif(s.pb, 0) END AS review_body_length"
        f"{extra} FROM r5 LEFT JOIN s ON {son}"
    )
    ctes = f"WITH r1 AS ({r1}), {modes}, r2 AS ({r2}), r3 AS ({r3}), r4 AS ({r4}), r5 AS ({r5}), s AS ({stats})"
    if stage == "policy":
        return (
            f"{ctes} SELECT split, _c0, product_title, review_headline, review_body, review_date, "
            "marketplace_id, product_category_id, verified_purchase, vine FROM r3"
        )
    return f"{ctes} {final}"


# Reference SQL (DuckDB) for the jobs above.
PREPROCESS_SQL = _preprocess_sql()
FIT_ON_TRAIN_PREPROCESS_SQL = _preprocess_sql(fit_on_train=True)
PREPROCESS_KEEP_UNKNOWN_KEYS_SQL = _preprocess_sql(keep_unknown=True)
FIT_ON_TRAIN_KEEP_UNKNOWN_KEYS_SQL = _preprocess_sql(fit_on_train=True, keep_unknown=True)
SPLIT_MISSING_POLICY_SQL = _preprocess_sql(stage="policy")
CATEGORY_REVIEW_COUNTS_SQL = (
    "SELECT f.split, c.product_category, count(*) AS n_reviews, CAST(sum(f.vine) AS BIGINT) AS n_vine, "
    f"avg(f.review_body_length) AS mean_body_ratio FROM ({PREPROCESS_SQL}) f "
    f"JOIN {_sql.CATEGORY_LOOKUP} c ON c.id = f.product_category_id GROUP BY 1, 2"
)
REVIEWS_BY_WEEKDAY_SQL = (
    "SELECT split, marketplace_id, review_date_day_of_week, count(*) AS n_reviews, "
    "avg(review_body_length) AS mean_body_ratio, CAST(sum(verified_purchase) AS BIGINT) AS n_verified "
    f"FROM ({PREPROCESS_SQL}) GROUP BY 1, 2, 3"
)
_TRAIN_USABLE = (
    f"SELECT _c0, {_sql.weekday()} AS review_date_day_of_week, length(b) AS n FROM ("
    f"SELECT _c0, review_date, product_category_id, marketplace_id, nullif({_sql.clean('product_title')}, '') AS t, "
    f"nullif({_sql.clean('review_body')}, '') AS b FROM {_sql.ROUTED} WHERE split = 'train' "
    "AND nullif(review_date, '') IS NOT NULL) "
    f"WHERE t IS NOT NULL AND b IS NOT NULL AND product_category_id IN (SELECT id FROM {_sql.CATEGORY_LOOKUP}) "
    f"AND marketplace_id IN (SELECT id FROM {_sql.MARKETPLACE_LOOKUP})"
)
TRAIN_WEEKDAY_BODY_RATIO_SQL = (
    "SELECT u._c0, u.review_date_day_of_week, CASE WHEN p.p = 0 THEN NULL WHEN u.n > p.p THEN 1.0 ELSE u.n / nullif(p.p, 0) END "
    f"AS review_body_length FROM ({_TRAIN_USABLE}) u, (SELECT quantile_cont(n, 0.95) AS p FROM ({_TRAIN_USABLE})) p"
)
_FLAGS = (
    f"SELECT {_sql.split_of()} AS split, "
    f"({_sql.split_of()} = 'train' AND (nullif({_sql.clean('product_title')}, '') IS NULL "
    f"OR nullif({_sql.clean('review_body')}, '') IS NULL OR nullif(review_date, '') IS NULL)) AS dropped, "
    "product_category_id, marketplace_id FROM reviews"
)
_FLAGS_OUTSIDE_TRAIN = f"(SELECT * FROM ({_FLAGS}) WHERE split <> 'train')"
_FLAGS_IMPUTED = (
    "SELECT f.split, f.dropped, "
    "CASE WHEN f.split <> 'train' THEN coalesce(f.product_category_id, c.v) ELSE f.product_category_id END AS cat, "
    "CASE WHEN f.split <> 'train' THEN coalesce(f.marketplace_id, m.v) ELSE f.marketplace_id END AS mkt "
    f"FROM ({_FLAGS}) f "
    f"LEFT JOIN {_sql.mode_of(_FLAGS_OUTSIDE_TRAIN, 'product_category_id', 'split')} c ON c.split = f.split "
    f"LEFT JOIN {_sql.mode_of(_FLAGS_OUTSIDE_TRAIN, 'marketplace_id', 'split')} m ON m.split = f.split "
    "WHERE f.split IS NOT NULL"
)
ROW_LOSS_BY_STAGE_SQL = (
    "SELECT split, count(*) AS n_loaded, CAST(count(*) FILTER (WHERE NOT dropped) AS BIGINT) AS n_after_drop, "
    f"CAST(count(*) FILTER (WHERE NOT dropped AND cat IN (SELECT id FROM {_sql.CATEGORY_LOOKUP})) AS BIGINT) "
    "AS n_after_category, "
    f"CAST(count(*) FILTER (WHERE NOT dropped AND cat IN (SELECT id FROM {_sql.CATEGORY_LOOKUP}) "
    f"AND mkt IN (SELECT id FROM {_sql.MARKETPLACE_LOOKUP})) AS BIGINT) AS n_output, "
    f"(SELECT count(*) FROM reviews WHERE {_sql.split_of()} IS NULL) AS n_unrouted "
    f"FROM ({_FLAGS_IMPUTED}) GROUP BY split"
)

_STAGE_COLUMNS = (
    "_c0", "ingested_at", "review_id", "product_id", "product_parent", "product_title", "vine",
    "verified_purchase", "review_headline", "review_body", "review_date", "marketplace_id",
    "product_category_id", "helpful_votes", "total_votes",
)
_STAGE_INITIAL = (
    "SELECT split, _c0, ingested_at, nullif(review_id, '') AS review_id, "
    "nullif(product_id, '') AS product_id, product_parent, "
    f"nullif({_sql.clean('product_title')}, '') AS product_title, nullif(vine, '') AS vine, "
    "nullif(verified_purchase, '') AS verified_purchase, "
    f"nullif({_sql.clean('review_headline')}, '') AS review_headline, "
    f"nullif({_sql.clean('review_body')}, '') AS review_body, nullif(review_date, '') AS review_date, "
    f"marketplace_id, product_category_id, helpful_votes, total_votes FROM {_sql.ROUTED}"
)
_STAGE_OUTSIDE_TRAIN = "(SELECT * FROM s0 WHERE split <> 'train')"
_STAGE_CLEANED = (
    "SELECT s0.* REPLACE ("
    + ", ".join(
        f"CASE WHEN s0.split <> 'train' THEN coalesce(s0.{c}, m{i}.v) ELSE s0.{c} END AS {c}"
        for i, c in enumerate(MODE_COLUMNS)
    )
    + ", coalesce(s0.product_title, '') AS product_title, "
    "coalesce(s0.review_headline, '') AS review_headline, coalesce(s0.review_body, '') AS review_body) "
    "FROM s0 "
    + " ".join(
        f"LEFT JOIN {_sql.mode_of(_STAGE_OUTSIDE_TRAIN, c, 'split')} m{i} ON m{i}.split = s0.split"
        for i, c in enumerate(MODE_COLUMNS)
    )
    + " WHERE NOT (s0.split = 'train' AND (s0.product_title IS NULL OR s0.review_body IS NULL "
    "OR s0.review_date IS NULL))"
)
_STAGE_JOINED = (
    "SELECT s1.*, c.product_category, m.marketplace FROM s1 "
    f"JOIN {_sql.CATEGORY_LOOKUP} c ON c.id = s1.product_category_id "
    f"JOIN {_sql.MARKETPLACE_LOOKUP} m ON m.id = s1.marketplace_id"
)
_STAGE_FILLED = "SELECT * REPLACE (coalesce(nullif(marketplace, ''), 'UNDEFINED') AS marketplace) FROM s2"


def _stage_report(stage: str, source: str, columns) -> str:
    entries = ", ".join(
        f"{{'column_name': '{c}', 'n_missing': CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)}}"
        for c in columns
    )
    return (
        f"SELECT stage, split, unnest(l, recursive := true), n_rows FROM (SELECT '{stage}' AS stage, "
        f"split, count(*) AS n_rows, [{entries}] AS l FROM {source} GROUP BY split)"
    )


MISSING_REPORT_BY_STAGE_SQL = (
    f"WITH s0 AS ({_STAGE_INITIAL}), s1 AS ({_STAGE_CLEANED}), s2 AS ({_STAGE_JOINED}), "
    f"s3 AS ({_STAGE_FILLED}) "
    + " UNION ALL ".join(
        _stage_report(stage, src, cols)
        for stage, src, cols in (
            ("initial", "s0", _STAGE_COLUMNS),
            ("after_cleaning", "s1", _STAGE_COLUMNS),
            ("after_joining", "s2", (*_STAGE_COLUMNS, "product_category", "marketplace")),
            ("after_marketplace", "s3", (*_STAGE_COLUMNS, "product_category", "marketplace")),
        )
    )
)
