"""The preprocessing job over an input folder of CSV shards and JSON lookups.

This is the job a data team schedules: list the folder, route shards to splits by file name,
read both lookups, optionally report missing values on the raw splits, preprocess, and write
one CSV folder per split, replacing earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewprep.ml.helpfulness import helpful_label
from reviewprep.operators.profile import missing_report
from reviewprep.operators.types import conform
from reviewprep.plans.preprocess import cleaned_rows, features_from_cleaned
from reviewprep.sources.shards import SHARD_SCHEMA, load_splits
from reviewprep.sources.sinks import read_splits_csv, write_splits_csv
from reviewprep.sources.tables import REVIEW_COLUMNS
from reviewprep.storage import stored

# Types of the written feature columns (the split comes from the folder names).
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("_c0", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("marketplace_id", T.IntegerType()),
        T.StructField("product_category_id", T.IntegerType()),
        T.StructField("verified_purchase", T.IntegerType()),
        T.StructField("vine", T.IntegerType()),
        T.StructField("review_date_day_of_week", T.IntegerType()),
        T.StructField("review_headline_length", T.DoubleType()),
        T.StructField("review_body_length", T.DoubleType()),
    ]
)


def _routed_columns(reviews: DataFrame) -> DataFrame:
    return reviews.select("split", *[c for c in REVIEW_COLUMNS if c != "source_file"])


def load_routed(
    spark: SparkSession, input_dir: str, schema: T.StructType | None = SHARD_SCHEMA
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Routed raw rows of an input folder and both lookups.

    The rows are written as Parquet to the shared folder right after loading: CSV is parsed once
    however many passes follow, and later passes read only the columns they need. Without a ``schema``
    it is parsed once more to find the types, and columns that are no review columns are kept too.
    """
    loaded = load_splits(spark, input_dir, schema)
    rows = _routed_columns(loaded.reviews) if schema else conform(loaded.reviews, SHARD_SCHEMA).drop("source_file")
    return stored(rows, "loaded-rows"), loaded.categories, loaded.marketplaces


def missing_report_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """The missing-value report of the raw, uncleaned splits of an input folder."""
    return missing_report(_routed_columns(load_splits(spark, input_dir).reviews), by=["split"])


def preprocess_loaded(
    spark: SparkSession,
    rows: DataFrame,
    categories: DataFrame,
    marketplaces: DataFrame,
    output_dir: str,
    fit_on_train: bool = False,
    keep_unknown_keys: bool = False,
    keep: Sequence[str] = (),
    max_runs: int | None = None,
) -> DataFrame:
    """Preprocess routed raw rows and write them under ``output_dir/split=<name>/``.

    The options are those of :func:`reviewprep.plans.preprocess.preprocess`.
    """
    cleaned = cleaned_rows(rows, categories, marketplaces, fit_on_train, keep_unknown_keys, max_runs)
    # Statistics and output both read the cleaned rows: keep them for the write, so each text is
    # cleaned once; lost cached blocks are recomputed from the stored input.
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = features_from_cleaned(cleaned, fit_on_train, keep_unknown_keys, keep)
        write_splits_csv(features, output_dir)
    finally:
        cleaned.unpersist()
    written = T.StructType([f for f in features.schema.fields if f.name != "split"])
    return read_splits_csv(spark, output_dir, written, keep_empty=True).select(*features.columns)


def preprocess_folder(
    spark: SparkSession, input_dir: str, output_dir: str, schema: T.StructType | None = SHARD_SCHEMA, **options
) -> DataFrame:
    """Preprocess an input folder and write it as CSV under ``output_dir/split=<name>/``.

    ``schema=None`` takes the columns as the shards' headers name them, so ``keep`` can pass on any of
    them. The other ``options`` are ``fit_on_train``, ``keep_unknown_keys``, ``keep`` and ``max_runs``.
    Returns the written rows as read back ("" stays "", so the rows equal what was written).
    """
    return preprocess_loaded(spark, *load_routed(spark, input_dir, schema), output_dir, **options)


def helpfulness_dataset_folder(
    spark: SparkSession, input_dir: str, output_dir: str, max_runs: int | None = None
) -> DataFrame:
    """Write the data set that helpfulness classifiers learn from, one CSV folder per split.

    Features are fitted on train, rows with missing or unknown lookup keys stay, and each row carries its
    ``review_id`` and ``helpful``: 1 or 0 by its own votes, NULL without votes. ``max_runs`` strips only
    that many runs of symbols from each text.
    """
    rows, categories, marketplaces = load_routed(spark, input_dir)
    rows = rows.withColumn("helpful", helpful_label().cast("int"))
    options = {"fit_on_train": True, "keep_unknown_keys": True, "keep": ("review_id", "helpful")}
    return preprocess_loaded(spark, rows, categories, marketplaces, output_dir, max_runs=max_runs, **options)


def report_then_preprocess_folder(
    spark: SparkSession, input_dir: str, output_dir: str, report_dir: str
) -> DataFrame:
    """Both entry points in order, over one load: the raw missing-value report (written as
    Parquet to ``report_dir``), then the preprocessing written to ``output_dir``."""
    rows, categories, marketplaces = load_routed(spark, input_dir)
    missing_report(rows, by=["split"]).write.mode("overwrite").parquet(report_dir)
    return preprocess_loaded(spark, rows, categories, marketplaces, output_dir)
