"""Preprocessing with statistics that were fitted beforehand and stored, or kept current by counts.

Modes and percentiles are taken once from the training rows and kept as a table of one row. Rows that
arrive later get their features from that row alone, so a row's features never depend on what else
arrives with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.dates import day_of_week
from reviewprep.operators._stats import attach_stats
from reviewprep.operators.features import encode_yes_no
from reviewprep.operators.lookup import key_known
from reviewprep.operators.missing import empty_to_null, impute_constant, mode_stats
from reviewprep.plans.preprocess import (
    FLAG_COLUMNS,
    LENGTH_COLUMNS,
    MODE_COLUMNS,
    PERCENTILE,
    TEXT_COLUMNS,
    TRAIN,
    WEEKDAY,
    cleaned_rows,
    drop_incomplete_train,
    feature_stats,
    features_from_stats,
    fill_marketplace_name,
    initial_stage,
    join_lookups,
    select_features,
    text_lengths,
)


KEYS = ("product_category_id", "marketplace_id")


def fit_statistics(routed: DataFrame, categories: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """One row with what the train rows of ``routed`` usually have: the most frequent keys, flags and
    weekday, and the 95th percentiles of the text lengths."""
    train = routed.where(F.col("split") == TRAIN)
    modes = mode_stats(empty_to_null(train.select(*MODE_COLUMNS)), MODE_COLUMNS)
    cleaned = cleaned_rows(train, categories, marketplaces, fit_on_train=True)
    lengths = feature_stats(cleaned.withColumn(WEEKDAY, day_of_week("review_date")), by=())
    return attach_stats(modes, lengths, by=())


def preprocess_fitted(
    routed: DataFrame,
    statistics: DataFrame,
    categories: DataFrame,
    marketplaces: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The feature columns of ``routed`` rows, by the stored row of :func:`fit_statistics`.

    Equals the preprocessing that fits on train, for any subset of its rows and also for a stream.
    """
    return add_fitted_features(cleaned_initial(routed), statistics, categories, marketplaces, (), keep)


def cleaned_initial(routed: DataFrame) -> DataFrame:
    """``routed`` rows cleaned, without the incomplete ones of train: all that needs no statistics."""
    return initial_stage(drop_incomplete_train(routed))


def add_fitted_features(
    initial: DataFrame,
    statistics: DataFrame,
    categories: DataFrame,
    marketplaces: DataFrame,
    by: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """The feature columns of :func:`cleaned_initial` rows, by a row of ``statistics`` for each ``by``."""
    df = attach_stats(initial, statistics, by=by)
    outside_train = F.col("split") != TRAIN
    df = df.withColumns({c: F.coalesce(c, F.when(outside_train, F.col(f"__mode_{c}"))) for c in MODE_COLUMNS})
    df = fill_marketplace_name(join_lookups(impute_constant(df, TEXT_COLUMNS, ""), categories, marketplaces))
    df = encode_yes_no(text_lengths(df), FLAG_COLUMNS).withColumn(WEEKDAY, day_of_week("review_date"))
    return select_features(features_from_stats(df), keep)


def statistic_counts(initial: DataFrame, categories: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """How often each value occurs that the statistics of a split are taken from.

    Counts of several batches add up to those of all their rows (:func:`add_counts`), and exact modes
    and percentiles follow from them (:func:`statistics_from_counts`). Columns: split, ``column``, the
    value as ``number`` or ``text``, ``gaps`` and ``n``. There is a row for each distinct value, such as a
    length, not for each review.

    Weekdays and lengths count only rows whose keys are known. Outside train a missing key is filled
    later, so such rows are counted apart: ``gaps`` is 1 without a category, 2 without a marketplace, 3
    without either. Keys and flags have ``gaps`` -1.
    """
    rows = key_known(key_known(initial, categories, KEYS[0], "__known_0"), marketplaces, KEYS[1], "__known_1")
    outside_train = F.col("split") != TRAIN
    missing = [outside_train & F.col(key).isNull() for key in KEYS]
    usable = (F.col("__known_0") | missing[0]) & (F.col("__known_1") | missing[1])
    gaps = missing[0].cast("int") + 2 * missing[1].cast("int")
    entry = lambda column, number, text, gaps: F.struct(
        F.lit(column).alias("column"), number.cast("long").alias("number"), text.cast("string").alias("text"), gaps.alias("gaps")
    )
    modes = [entry(c, F.lit(None) if c in FLAG_COLUMNS else F.col(c), F.col(c) if c in FLAG_COLUMNS else F.lit(None), F.lit(-1)) for c in MODE_COLUMNS]
    lengths = {c: F.length(F.coalesce(c, F.lit(""))) for c in LENGTH_COLUMNS}
    features = [entry(c, v, F.lit(None), gaps) for c, v in ({WEEKDAY: day_of_week("review_date")} | lengths).items()]
    entries = F.concat(
        F.when(outside_train, F.array(*modes)).otherwise(F.array()),
        F.when(usable, F.array(*features)).otherwise(F.array()),
    )
    values = rows.select("split", F.explode(entries).alias("e")).select("split", "e.*", F.lit(1).cast("long").alias("n"))
    return add_counts(values.where("number is not null or text is not null"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Counts of the same value added up."""
    return counts.groupBy("split", "column", "number", "text", "gaps").agg(F.sum("n").alias("n"))


def statistics_from_counts(counts: DataFrame, categories: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """The statistics of each split, one row for each, from :func:`statistic_counts`."""
    best = lambda column: F.min(F.when(F.col("column") == column, F.struct(-F.col("n"), "number", "text")))
    modes = counts.groupBy("split").agg(*[best(c)["text" if c in FLAG_COLUMNS else "number"].alias(f"__mode_{c}") for c in MODE_COLUMNS])
    modes = modes.withColumns({f"__mode_{key}": F.col(f"__mode_{key}").cast("int") for key in KEYS})
    # Rows without a key stay if the usual key that they get is known.
    modes = key_known(key_known(modes, categories, f"__mode_{KEYS[0]}", "__known_0"), marketplaces, f"__mode_{KEYS[1]}", "__known_1")
    filled = counts.where("gaps >= 0").join(F.broadcast(modes.select("split", "__known_0", "__known_1")), "split")
    filled = filled.where("(gaps & 1 = 0 or __known_0) and (gaps & 2 = 0 or __known_1)")
    filled = filled.groupBy("split", "column", "number", "text").agg(F.sum("n").alias("n"))
    length = lambda c: F.percentile(F.when(F.col("column") == c, F.col("number")), F.lit(PERCENTILE), F.col("n"))
    features = filled.groupBy("split").agg(
        best(WEEKDAY)["number"].cast("int").alias("__weekday_mode"), *[length(c).alias(f"__p_{c}") for c in LENGTH_COLUMNS]
    )
    return attach_stats(modes.drop("__known_0", "__known_1"), features, by=["split"])
