"""The two lookup layouts: records (``[{"id": .., "name": ..}, ..]``) and columns
(``{"id": {"0": 0, ..}, "name": {"0": null, ..}}``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORY_NAME = "product_category"
MARKETPLACE_NAME = "marketplace"


def category_lookup(records: DataFrame, name_as: str = CATEGORY_NAME) -> DataFrame:
    """``id, <name_as>`` from record-style rows ``id, name``; values unchanged."""
    return records.select(F.col("id").cast("bigint").alias("id"), F.col("name").alias(name_as))


def marketplace_lookup(columns: DataFrame, name_as: str = MARKETPLACE_NAME) -> DataFrame:
    """One row per ``id`` entry, with the ``name`` entry of the same row-index key.

    ``columns`` holds ``id`` and ``name`` as arrays of ``(key, value)`` entries. Names are
    aligned by key, never by position, so a missing name entry gives NULL instead of shifting
    later names; name entries whose key has no id give no row.
    """
    ids = columns.select(F.explode("id").alias("__e"), "name")
    same_key = F.filter("name", lambda n: n["key"] == F.col("__e.key"))
    return ids.select(
        F.col("__e.value").cast("bigint").alias("id"),
        F.try_element_at(same_key, F.lit(1))["value"].alias(name_as),
    )


def read_category_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a record-style JSON lookup file (a one-line array of ``{id, name}`` objects)."""
    raw = spark.read.schema("id bigint, name string").json(path)
    return category_lookup(raw)


def read_marketplace_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a column-oriented JSON lookup file (``{"id": {index: id}, "name": {index: name}}``)."""
    raw = spark.read.schema("id map<string, bigint>, name map<string, string>").json(
        path, multiLine=True
    )
    entries = raw.select(
        F.map_entries("id").alias("id"), F.coalesce(F.map_entries("name"), F.array()).alias("name")
    )
    return marketplace_lookup(entries)
