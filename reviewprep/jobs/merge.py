"""Upserting review rows into a table keyed by review id, one landing day per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.plans.preprocess import clean_texts
from reviewprep.sources.keyed_table import KeyedTable
from reviewprep.storage import exists, input_key, job_dir

# Columns of the merged table.
MERGED_COLUMNS = (
    "review_id",
    "split",
    "_c0",
    "ingested_at",
    "product_id",
    "product_title",
    "review_headline",
    "review_body",
    "review_date",
    "helpful_votes",
    "total_votes",
)
LATEST_ORDER = ("ingested_at", "_c0")


def landing_day(ts: str = "ingested_at") -> F.Column:
    """Days since 1970-01-01 of the UTC calendar day of a timestamp."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("long")


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed review table at ``path``: latest row per review id."""
    return KeyedTable(spark, path, "review_id", LATEST_ORDER)


def merge_days(table: KeyedTable, rows: DataFrame, day: str) -> list[int]:
    """Merge each landing day of ``rows`` that is new or has grown since it was merged, in order.

    The number of rows of each merged day is recorded after the merge, so a stopped run resumes with the
    day it was at. The first load of a table merges all days at once, which gives the same rows. Returns
    the merged days.
    """
    record = f"{table.path}/merged_days"
    counts = dict(rows.groupBy(day).count().collect())
    done: dict[int, int] = {}
    if exists(table.spark, record):
        done = dict(table.spark.read.schema("day long, n_rows long").parquet(record).groupBy("day").agg(F.max("n_rows")).collect())
    pending = sorted(d for d, n in counts.items() if n > done.get(d, 0))
    for days in [[d] for d in pending] if done else [pending] if pending else []:
        table.merge(rows.where(F.col(day).isin(days)).drop(day) if done else rows.drop(day))
        merged = table.spark.createDataFrame([(d, counts[d]) for d in days], "day long, n_rows long")
        merged.coalesce(1).write.mode("append").parquet(record)
    return pending


def merge_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the routed, cleaned review rows into the keyed table, one landing day per batch.

    There is one lasting table for each input folder. Later runs merge the UTC landing days that are new
    or got further rows. Returns the table: one row per review id.
    """
    rows = clean_texts(inputs.routed(spark, data_dir)).select(
        *MERGED_COLUMNS, landing_day().alias("__landing_day")
    )
    table = review_table(spark, f"{job_dir(spark, 'merge_review_batches')}/{input_key(data_dir)}")
    merge_days(table, rows, "__landing_day")
    return table.read().select(*MERGED_COLUMNS)


# Reference SQL (DuckDB) for the job above.
MERGE_REVIEW_BATCHES_SQL = (
    "SELECT review_id, split, _c0, ingested_at, product_id, "
    + ", ".join(
        f"{_sql.clean(c)} AS {c}" for c in ("product_title", "review_headline", "review_body")
    )
    + ", review_date, helpful_votes, total_votes FROM (SELECT *, row_number() OVER (PARTITION BY "
    f"review_id ORDER BY ingested_at DESC, _c0 DESC) AS rn FROM {_sql.ROUTED} "
    "WHERE review_id IS NOT NULL) WHERE rn = 1"
)
