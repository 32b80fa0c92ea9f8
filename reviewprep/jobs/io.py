"""Source and sink jobs: the two lookup layouts, the CSV split writer and shard loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.sources.shards import (
    SHARD_SCHEMA,
    load_splits,
    read_csv_shards,
    route_input_files,
)
from reviewprep.sources.sinks import read_splits_csv, write_splits_csv
from reviewprep.sources.tables import REVIEW_COLUMNS
from reviewprep.storage import job_dir

# Columns the split-writer job writes and reads back.
WRITTEN_COLUMNS = ("_c0", "review_id", "product_title", "review_headline", "review_body", "review_date")


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record-style category lookup as ``id, product_category``."""
    return inputs.categories(spark, data_dir)


def scan_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column-oriented marketplace lookup as one ``id, marketplace`` row per id."""
    return inputs.marketplaces(spark, data_dir)


def write_splits_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write routed reviews as CSV, one folder per split, and return the rows read back.

    The output folder is fixed per job under the shared folder and is replaced on every run.
    """
    out = f"{job_dir(spark, 'write_splits_csv')}/output"
    df = inputs.routed(spark, data_dir).select("split", *WRITTEN_COLUMNS)
    write_splits_csv(df, out)
    schema = T.StructType([df.schema[c] for c in WRITTEN_COLUMNS])
    return read_splits_csv(spark, out, schema)


def scan_csv_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every review CSV shard of ``input_dir`` (routed or not) read with the known schema."""
    files = route_input_files(spark, input_dir)
    paths = [p for ps in files.shards.values() for p in ps] + [
        p for p in files.ignored if p.endswith(".csv")
    ]
    df = read_csv_shards(spark, paths, SHARD_SCHEMA)
    return df.select(*REVIEW_COLUMNS)


def stack_shards_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """All shards of each split stacked: ``split, source_file, _c0`` per row read."""
    loaded = load_splits(spark, input_dir)
    return loaded.reviews.select("split", "source_file", "_c0")


def load_splits_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """The routed review rows of ``input_dir``: ``split`` and the review columns."""
    loaded = load_splits(spark, input_dir)
    cols = [c for c in REVIEW_COLUMNS if c != "source_file"]
    return loaded.reviews.select("split", *cols)


# Reference SQL (DuckDB) for the jobs above.
SCAN_JSON_RECORDS_SQL = f"SELECT * FROM {_sql.CATEGORY_LOOKUP}"
SCAN_JSON_COLUMNS_SQL = f"SELECT * FROM {_sql.MARKETPLACE_LOOKUP}"
# Rows read back from CSV: "" reads as NULL.
WRITE_SPLITS_CSV_SQL = (
    "SELECT split, _c0, nullif(review_id, '') AS review_id, nullif(product_title, '') AS product_title, "
    "nullif(review_headline, '') AS review_headline, nullif(review_body, '') AS review_body, "
    f"nullif(review_date, '') AS review_date FROM {_sql.ROUTED}"
)
LOAD_SPLITS_SQL = f"SELECT * FROM {_sql.ROUTED}"
STACK_SHARDS_SQL = (
    f"SELECT {_sql.split_of()} AS split, source_file, _c0 FROM reviews "
    f"WHERE {_sql.split_of()} IS NOT NULL"
)
_STRING_COLUMNS = {f.name for f in SHARD_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
# Rows read from CSV with the default reader: "" reads as NULL.
SCAN_CSV_SQL = (
    "SELECT _c0, nullif(source_file, '') AS source_file, ingested_at, "
    + ", ".join(
        f"nullif({c}, '') AS {c}" if c in _STRING_COLUMNS else c
        for c in REVIEW_COLUMNS[3:]
    )
    + " FROM reviews"
)
