"""Each job compared with its DuckDB reference SQL over the review tables."""

import math
import os

import duckdb
import pytest

from reviewprep.jobs import features, helpfulness, io, merge, missing, ml, preprocess, quality, reports, text

CASES = {
    "preprocess": (preprocess.preprocess_table, preprocess.PREPROCESS_SQL),
    "fit_on_train": (preprocess.fit_on_train_preprocess, preprocess.FIT_ON_TRAIN_PREPROCESS_SQL),
    "keep_unknown": (preprocess.preprocess_keep_unknown_keys, preprocess.PREPROCESS_KEEP_UNKNOWN_KEYS_SQL),
    "policy": (preprocess.split_missing_policy, preprocess.SPLIT_MISSING_POLICY_SQL),
    "train_ratio": (preprocess.train_weekday_body_ratio, preprocess.TRAIN_WEEKDAY_BODY_RATIO_SQL),
    "category_counts": (preprocess.category_review_counts, preprocess.CATEGORY_REVIEW_COUNTS_SQL),
    "by_weekday": (preprocess.reviews_by_weekday, preprocess.REVIEWS_BY_WEEKDAY_SQL),
    "row_loss": (preprocess.row_loss_by_stage, preprocess.ROW_LOSS_BY_STAGE_SQL),
    "stage_report": (preprocess.missing_report_by_stage, preprocess.MISSING_REPORT_BY_STAGE_SQL),
    "json_records": (io.scan_json_records, io.SCAN_JSON_RECORDS_SQL),
    "json_columns": (io.scan_json_columns, io.SCAN_JSON_COLUMNS_SQL),
    "write_csv": (io.write_splits_csv_job, io.WRITE_SPLITS_CSV_SQL),
    "html": (text.strip_html_job, text.STRIP_HTML_SQL),
    "emoji": (text.strip_emoji_job, text.STRIP_EMOJI_SQL),
    "symbols": (text.strip_symbols_job, text.STRIP_SYMBOLS_SQL),
    "symbols_capped": (text.strip_symbols_capped_job, text.STRIP_SYMBOLS_CAPPED_SQL),
    "clean": (text.clean_text_columns, text.CLEAN_TEXT_COLUMNS_SQL),
    "cleaning_impact": (text.text_cleaning_impact, text.TEXT_CLEANING_IMPACT_SQL),
    "length_profile": (text.text_length_profile, text.TEXT_LENGTH_PROFILE_SQL),
    "empty_to_null": (missing.empty_to_null_job, missing.EMPTY_TO_NULL_SQL),
    "drop_missing": (missing.drop_missing_job, missing.DROP_MISSING_SQL),
    "impute_constant": (missing.impute_constant_job, missing.IMPUTE_CONSTANT_SQL),
    "impute_mode": (missing.impute_mode_job, missing.IMPUTE_MODE_SQL),
    "impute_mean": (missing.impute_mean_job, missing.IMPUTE_MEAN_SQL),
    "group_mode": (missing.group_mode_job, missing.GROUP_MODE_SQL),
    "impute_group_mode": (missing.impute_group_mode_job, missing.IMPUTE_GROUP_MODE_SQL),
    "fill_title": (missing.fill_title_from_product, missing.FILL_TITLE_FROM_PRODUCT_SQL),
    "fill_category": (missing.fill_category_from_product, missing.FILL_CATEGORY_FROM_PRODUCT_SQL),
    "complete_from_product": (missing.complete_reviews_from_product, missing.COMPLETE_REVIEWS_FROM_PRODUCT_SQL),
    "missing_numeric": (missing.missing_numeric, missing.MISSING_NUMERIC_SQL),
    "missing_categorical": (missing.missing_categorical, missing.MISSING_CATEGORICAL_SQL),
    "missing_report": (missing.missing_value_report, missing.MISSING_VALUE_REPORT_SQL),
    "lookup_join": (features.lookup_join_job, features.LOOKUP_JOIN_SQL),
    "yes_no": (features.encode_yes_no_job, features.ENCODE_YES_NO_SQL),
    "weekday": (features.day_of_week_job, features.DAY_OF_WEEK_SQL),
    "length_ratio": (features.length_ratio_job, features.LENGTH_RATIO_SQL),
    "weekday_fill": (features.weekday_mode_fill_job, features.WEEKDAY_MODE_FILL_SQL),
    "marketplace_fill": (features.marketplace_name_fill_job, features.MARKETPLACE_NAME_FILL_SQL),
    "unknown_keys": (features.unknown_lookup_keys, features.UNKNOWN_LOOKUP_KEYS_SQL),
    "flag_audit": (quality.flag_value_audit, quality.FLAG_VALUE_AUDIT_SQL),
    "date_audit": (quality.date_format_audit, quality.DATE_FORMAT_AUDIT_SQL),
    "validate": (quality.validate_review_rows, quality.VALIDATE_REVIEW_ROWS_SQL),
    "quarantine": (quality.quarantine_bad_reviews, quality.QUARANTINE_BAD_REVIEWS_SQL),
    "dedupe": (quality.dedupe_review_rows, quality.DEDUPE_REVIEW_ROWS_SQL),
    "latest": (quality.latest_review_versions, quality.LATEST_REVIEW_VERSIONS_SQL),
    "history": (quality.review_version_history, quality.REVIEW_VERSION_HISTORY_SQL),
    "shards": (quality.shard_inventory, quality.SHARD_INVENTORY_SQL),
    "late": (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "repeats": (quality.repeat_delivery_report, quality.REPEAT_DELIVERY_REPORT_SQL),
    "leakage": (quality.split_leakage_report, quality.SPLIT_LEAKAGE_REPORT_SQL),
    "parent_conflicts": (quality.product_parent_conflicts, quality.PRODUCT_PARENT_CONFLICTS_SQL),
    "product_stats": (reports.product_review_stats, reports.PRODUCT_REVIEW_STATS_SQL),
    "top_products": (reports.top_products, reports.TOP_PRODUCTS_SQL),
    "most_helpful": (reports.most_helpful_reviews, reports.MOST_HELPFUL_REVIEWS_SQL),
    "daily": (reports.daily_review_counts, reports.DAILY_REVIEW_COUNTS_SQL),
    "monthly": (reports.monthly_helpfulness, reports.MONTHLY_HELPFULNESS_SQL),
    "helpfulness_label": (ml.helpfulness_label, ml.HELPFULNESS_LABEL_SQL),
    "product_history": (helpfulness.product_history_features, helpfulness.PRODUCT_HISTORY_FEATURES_SQL),
    "helpful_words": (helpfulness.helpful_words, helpfulness.HELPFUL_WORDS_SQL),
    "feature_drift": (helpfulness.feature_drift_by_month, helpfulness.FEATURE_DRIFT_BY_MONTH_SQL),
    "merge": (merge.merge_review_batches, merge.MERGE_REVIEW_BATCHES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("reviews", "categories", "marketplaces"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    job, sql = CASES[name]
    got = job(spark, path)
    want = con.sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in want.columns]
    assert _sorted(got.collect()) == _sorted(want.fetchall())
