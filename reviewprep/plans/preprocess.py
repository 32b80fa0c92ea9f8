"""The review preprocessing job as one lazy plan over a table with a ``split`` column.

Steps, in an order that changes results and is therefore fixed:

1. clean the three text columns (tags, emoji, symbols);
2. turn "" into NULL in every string column;
3. test and validation only: fill NULL marketplace_id, product_category_id, verified_purchase
   and vine with the split's most frequent value;
4. train only: drop rows lacking product_title, review_body or review_date;
5. fill NULL texts with "";
6. inner-join the category and marketplace lookups (rows with NULL or unknown keys go);
7. name a marketplace without a name "UNDEFINED";
8. encode the two flags as 0/1;
9. derive the weekday (Sunday 0) and fill a missing one with the split's most frequent weekday;
10. scale headline and body lengths by the split's exact 95th percentile;
11. project the fixed output columns.

Statistics are computed per split with partial aggregation and joined back as a broadcast of
at most three rows, so no step sends the table to a single task and nothing is collected.
The weekday mode and both percentiles come from one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.dates import day_of_week
from reviewprep.functions.routing import split_of_file
from reviewprep.functions.text import clean_text, cleans_to_empty
from reviewprep.operators._stats import attach_stats
from reviewprep.operators.features import encode_yes_no, ratio
from reviewprep.operators.lookup import lookup_join
from reviewprep.operators.missing import (
    drop_missing,
    empty_to_null,
    impute_constant,
    impute_mode,
)
from reviewprep.storage import stored

TRAIN = "train"
TEXT_COLUMNS = ("product_title", "review_headline", "review_body")
MODE_COLUMNS = ("marketplace_id", "product_category_id", "verified_purchase", "vine")
REQUIRED_COLUMNS = ("product_title", "review_body", "review_date")
FLAG_COLUMNS = ("verified_purchase", "vine")
LENGTH_COLUMNS = ("review_headline", "review_body")
WEEKDAY = "review_date_day_of_week"
PERCENTILE = 0.95
UNDEFINED_MARKETPLACE = "UNDEFINED"

# The output columns, in order.
FEATURE_COLUMNS = (
    "split",
    "_c0",
    "product_id",
    "product_title",
    "review_headline",
    "review_body",
    "marketplace_id",
    "product_category_id",
    "verified_purchase",
    "vine",
    WEEKDAY,
    "review_headline_length",
    "review_body_length",
)


def route_splits(reviews: DataFrame, keep_source: bool = False) -> DataFrame:
    """Rows of shards whose name routes to a split, with ``split`` first.

    ``source_file`` is dropped unless ``keep_source``; unrouted rows are left out.
    """
    routed = reviews.withColumn("split", split_of_file("source_file")).where(
        F.col("split").isNotNull()
    )
    cols = [c for c in reviews.columns if keep_source or c != "source_file"]
    return routed.select("split", *cols)


def clean_texts(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, max_runs: int | None = None
) -> DataFrame:
    """Clean ``columns`` in place (tags, then emoji, then symbols)."""
    return df.withColumns({c: clean_text(c, max_runs) for c in columns})


def initial_stage(routed: DataFrame, max_runs: int | None = None) -> DataFrame:
    """Steps 1-2: cleaned texts and "" as NULL."""
    return empty_to_null(clean_texts(routed, max_runs=max_runs))


def incomplete_after_cleaning(max_runs: int | None = None) -> Column:
    """Whether a raw row will lack product_title, review_body or review_date once cleaned and
    once "" is NULL; evaluated on the raw columns, before any cleaning."""
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        raw = F.col(c)
        if c in TEXT_COLUMNS:
            empty = cleans_to_empty(raw) if max_runs is None else clean_text(raw, max_runs) == ""
        else:
            empty = raw == ""
        missing = missing | raw.isNull() | empty
    return missing


def drop_incomplete_train(routed: DataFrame, max_runs: int | None = None) -> DataFrame:
    """Step 4 applied to raw rows: the same rows go, but before the texts are cleaned.

    Cleaning works row by row, so dropping first changes no result and spares the cleaning of
    dropped rows; it also keeps the drop's predicate from being evaluated again inside the
    cleaning projection.
    """
    train = F.coalesce(F.col("split") == TRAIN, F.lit(False))
    return routed.where(~(train & incomplete_after_cleaning(max_runs)))


def missing_policy(
    df: DataFrame, fit_on_train: bool = False, drop: bool = True, train: DataFrame | None = None
) -> DataFrame:
    """Steps 3-5: impute outside train, drop incomplete train rows, fill texts with "".

    ``drop=False`` skips the drop for rows already passed through :func:`drop_incomplete_train`;
    ``train`` then has all train rows, which the modes of ``fit_on_train`` are taken from.
    """
    split = F.col("split")
    outside_train = split != TRAIN
    if fit_on_train:
        df = impute_mode(df, MODE_COLUMNS, by=(), where=outside_train, fit=df.where(split == TRAIN) if train is None else train)
    else:
        df = impute_mode(df, MODE_COLUMNS, by=["split"], where=outside_train, fit=df.where(outside_train))
    if drop:
        df = drop_missing(df, REQUIRED_COLUMNS, where=split == TRAIN)
    return impute_constant(df, TEXT_COLUMNS, "")


def join_lookups(
    df: DataFrame, categories: DataFrame, marketplaces: DataFrame, how: str = "inner"
) -> DataFrame:
    """Step 6: add ``product_category`` and ``marketplace`` names by key."""
    df = lookup_join(df, categories, "product_category_id", "id", how)
    return lookup_join(df, marketplaces, "marketplace_id", "id", how)


def fill_marketplace_name(df: DataFrame) -> DataFrame:
    """Step 7: a NULL or "" marketplace name becomes "UNDEFINED"."""
    return impute_constant(df, ["marketplace"], UNDEFINED_MARKETPLACE)


def text_lengths(df: DataFrame) -> DataFrame:
    """Add the lengths that the ratios need, so that later steps can do without the texts."""
    return df.withColumns({f"__n_{c}": F.length(c) for c in LENGTH_COLUMNS})


def feature_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Weekday mode and length percentiles per group of :func:`text_lengths`, in one aggregation."""
    return df.groupBy(*by).agg(
        F.mode(F.col(WEEKDAY), True).alias("__weekday_mode"),
        *[F.percentile(f"__n_{c}", F.lit(PERCENTILE)).alias(f"__p_{c}") for c in LENGTH_COLUMNS],
    )


def add_features(df: DataFrame, fit_on_train: bool = False) -> DataFrame:
    """Steps 8-10: flags, filled weekday and length ratios."""
    df = encode_yes_no(df, FLAG_COLUMNS)
    df = df.withColumn(WEEKDAY, day_of_week("review_date"))
    if fit_on_train:
        stats = feature_stats(df.where(F.col("split") == TRAIN), by=())
        df = attach_stats(df, stats, by=())
    else:
        df = attach_stats(df, feature_stats(df, by=["split"]), by=["split"])
    return features_from_stats(df)


def features_from_stats(df: DataFrame) -> DataFrame:
    """Fill the weekday and scale the lengths by the statistics that :func:`feature_stats` names."""
    feats: dict[str, Column] = {
        WEEKDAY: F.coalesce(F.col(WEEKDAY), F.col("__weekday_mode")),
    }
    for c in LENGTH_COLUMNS:
        feats[f"{c}_length"] = ratio(F.col(f"__n_{c}"), F.col(f"__p_{c}"))
    return df.withColumns(feats).drop("__weekday_mode", *[f"__p_{c}" for c in LENGTH_COLUMNS])


def select_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Step 11: the fixed output columns in order, plus ``keep``."""
    return df.select(*FEATURE_COLUMNS, *keep)


def cleaned_rows(
    routed: DataFrame,
    categories: DataFrame,
    marketplaces: DataFrame,
    fit_on_train: bool = False,
    keep_unknown_keys: bool = False,
    max_runs: int | None = None,
) -> DataFrame:
    """Steps 1-7: cleaned, imputed rows with both lookup names, before any feature.

    Both the feature statistics and the output read these rows, so a job that writes its output
    can persist them to clean every text once (see :func:`features_from_cleaned`).
    """
    initial = initial_stage(drop_incomplete_train(routed, max_runs), max_runs)
    # The filled columns are keys and flags, so the rows they are fitted on need no text cleaning.
    train = empty_to_null(routed.where(F.col("split") == TRAIN).select(*MODE_COLUMNS))
    df = missing_policy(initial, fit_on_train, drop=False, train=train)
    df = join_lookups(df, categories, marketplaces, "left" if keep_unknown_keys else "inner")
    return text_lengths(fill_marketplace_name(df))


def features_from_cleaned(
    df: DataFrame,
    fit_on_train: bool = False,
    keep_unknown_keys: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Steps 8-11 over :func:`cleaned_rows`."""
    df = add_features(df, fit_on_train)
    extra = ("product_category", "marketplace") if keep_unknown_keys else ()
    return select_features(df, (*extra, *keep))


def preprocess(
    routed: DataFrame,
    categories: DataFrame,
    marketplaces: DataFrame,
    fit_on_train: bool = False,
    keep_unknown_keys: bool = False,
    keep: Sequence[str] = (),
    max_runs: int | None = None,
    checkpoint: bool = False,
) -> DataFrame:
    """The whole preprocessing over routed rows (``split`` plus the raw review columns).

    ``categories`` holds ``id, product_category`` and ``marketplaces`` ``id, marketplace``.
    ``fit_on_train`` takes every mode and percentile from train and applies them to all splits.
    ``keep_unknown_keys`` keeps rows whose keys are NULL or unknown and adds both names.
    ``keep`` passes further input columns through; ``max_runs`` caps the symbol deletion.

    With ``checkpoint`` the cleaned rows are written once as Parquet to the shared folder, with
    the columns that later steps need, and both the statistics and the output read them there:
    every text is cleaned once and the output's lineage starts at the files.
    """
    cleaned = cleaned_rows(routed, categories, marketplaces, fit_on_train, keep_unknown_keys, max_runs)
    if checkpoint:
        needed = {*FEATURE_COLUMNS, "review_date", "product_category", "marketplace", *keep}
        needed.update(f"__n_{c}" for c in LENGTH_COLUMNS)
        cleaned = stored(cleaned.select(*[c for c in cleaned.columns if c in needed]), "cleaned-rows")
    return features_from_cleaned(cleaned, fit_on_train, keep_unknown_keys, keep)


def preprocess_without_texts(
    routed: DataFrame, categories: DataFrame, marketplaces: DataFrame, fit_on_train: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """The feature columns other than texts, for reports, plus ``keep``: no text is stored on the way."""
    cleaned = cleaned_rows(routed, categories, marketplaces, fit_on_train).drop(*TEXT_COLUMNS)
    features = [c for c in FEATURE_COLUMNS if c not in TEXT_COLUMNS]
    return add_features(stored(cleaned, "cleaned-lengths"), fit_on_train).select(*features, *keep)
