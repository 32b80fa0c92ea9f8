"""Row validation: named rules, the reasons a row breaks, and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.dates import parse_review_date
from reviewprep.functions.routing import split_of_file
from reviewprep.operators.lookup import key_known

# Raw flag values the preprocessing understands.
VALID_FLAGS = ("", "Y", "N")


def rule_columns(df: DataFrame, categories: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Add ``split`` and ``reasons``: the sorted, distinct rule codes each raw row breaks.

    Lookup membership comes from two left joins with the (broadcast, unique) lookup ids.
    """
    df = df.withColumn("split", split_of_file("source_file"))
    df = key_known(df, categories, "product_category_id", "__cat_known")
    df = key_known(df, marketplaces, "marketplace_id", "__mkt_known")
    date = F.col("review_date")

    def bad_flag(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).isin(*VALID_FLAGS)

    rules: list[tuple[str, Column]] = [
        ("bad_date", (date.isNotNull() & (date != "")) & parse_review_date(date).isNull()),
        ("bad_flag", bad_flag("vine") | bad_flag("verified_purchase")),
        ("missing_date", date.isNull() | (date == "")),
        ("missing_product", F.col("product_id").isNull()),
        ("unknown_category", F.col("product_category_id").isNotNull() & ~F.col("__cat_known")),
        ("unknown_marketplace", F.col("marketplace_id").isNotNull() & ~F.col("__mkt_known")),
        ("unrouted", F.col("split").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.withColumn("reasons", reasons).drop("__cat_known", "__mkt_known")


def violation_counts(checked: DataFrame) -> DataFrame:
    """``split, reason, n_rows``: rows breaking each rule (a row counts once per rule)."""
    return (
        checked.select("split", F.explode("reasons").alias("reason"))
        .groupBy("split", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into (bad rows with their reasons, passing rows without them)."""
    bad = checked.where(F.size("reasons") > 0)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    return bad, good
