"""Review and lookup tables stored as Parquet under one folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.storage import input_key

# The raw review columns, in the order a review export holds them.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("_c0", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.IntegerType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.StringType()),
        T.StructField("marketplace_id", T.IntegerType()),
        T.StructField("product_category_id", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` dealt over at least ``min_partitions`` partitions (default: the session's parallelism)
    when its scan yields fewer.

    Text cleaning is CPU-bound, so a scan of a few large files or row groups would otherwise run
    on a few cores. Inputs of many files already have enough partitions and pass unchanged,
    without a shuffle. Rows are dealt by their number: a plain round-robin would sort them first, which
    spills large shards to disk.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.withColumn("__row", F.monotonically_increasing_id()).repartition(target, "__row").drop("__row")


def input_signature(spark: SparkSession, *paths: str) -> str:
    """A short name that changes whenever a file under ``paths`` is added, removed or changed
    (names, sizes and modification times; contents are not read)."""
    parts = []
    for path in paths:
        files = (
            spark.read.format("binaryFile")
            .load(path)
            .select("path", "length", "modificationTime")
            .orderBy("path")
            .collect()
        )
        parts.append(path + "|" + "|".join(f"{r.path}:{r.length}:{r.modificationTime}" for r in files))
    return input_key("||".join(parts))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review rows (one per delivered CSV line) of ``<data_dir>/reviews.parquet``."""
    return read_table(spark, data_dir, "reviews")


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category lookup as records ``id, name``."""
    return read_table(spark, data_dir, "categories")


def read_marketplaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketplace lookup in its column-oriented layout: ``id`` and ``name`` as lists of
    ``(key, value)`` entries keyed by row index."""
    return read_table(spark, data_dir, "marketplaces")
