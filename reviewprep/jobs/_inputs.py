"""Reading the review tables and lookups in the shapes the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewprep.plans.preprocess import route_splits
from reviewprep.sources.lookups import category_lookup, marketplace_lookup
from reviewprep.sources.tables import read_categories, read_marketplaces, read_reviews


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir)


def routed(spark: SparkSession, data_dir: str, keep_source: bool = False) -> DataFrame:
    return route_splits(read_reviews(spark, data_dir), keep_source)


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_lookup(read_categories(spark, data_dir))


def marketplaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace_lookup(read_marketplaces(spark, data_dir))
