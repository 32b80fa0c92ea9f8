"""Dealing rows into splits so that rows which belong together stay together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.operators.components import components
from reviewprep.operators.skew import salted_join
from reviewprep.storage import stored


def linked_groups(df: DataFrame, keys: Sequence[str], row_id: str = "_c0") -> DataFrame:
    """Add ``group_id``: the smallest ``row_id`` among all rows linked to a row.

    Rows are linked when they share ``row_id`` or a non-NULL value of one of ``keys``, directly or
    through other rows. The first key should be the one with the largest groups: its rows start out
    as one group, and only groups that share another key are then linked. ``df`` is stored on the way,
    so leave out columns that are not needed.
    """
    first = df.where(F.col(keys[0]).isNotNull()).groupBy(F.col(keys[0]).alias("__key")).agg(F.min(row_id).alias("__first"))
    rows = salted_join(df, first, keys[0], "__key").drop("__key")
    rows = stored(rows.withColumn("__first", F.coalesce("__first", row_id)), "linked-rows")
    links = []
    for key in (*keys[1:], row_id):
        pairs = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col("__first").alias("a")).distinct()
        shared = pairs.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("__last")).where("b < __last")
        links.append(pairs.join(shared, "key").where("a <> b").select("a", "b"))
    roots = components(stored(reduce(DataFrame.union, links).distinct(), "group-links"))
    found = salted_join(rows, roots, "__first", "node")
    return found.withColumn("group_id", F.coalesce("root", "__first")).drop("__first", "node", "root")


def deal_groups(sizes: DataFrame, targets: dict[str, int]) -> DataFrame:
    """Give each group (``group_id``, ``n`` rows) a ``split`` so that splits reach their target row counts.

    The largest group goes to the split with the largest target. The others are lined up by a hash of
    their id, and the line is cut where the targets are reached. So each split misses its target by at
    most the size of the second-largest group, if the largest fits into its split at all. The result
    depends only on the groups.

    Running sums are taken within 4,096 ranges of the hash and start from the ranges before.
    """
    *others, last = sorted(targets, key=lambda s: (targets[s], s))
    largest = sizes.orderBy(F.desc("n"), "group_id").first()
    if largest is None:
        return sizes.withColumn("split", F.lit(last))
    is_largest = F.col("group_id") == largest.group_id
    line = sizes.withColumn("__hash", F.xxhash64("group_id")).withColumn("__range", F.shiftright("__hash", 52))
    line = line.withColumn("__n", F.when(is_largest, 0).otherwise(F.col("n")))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = line.groupBy("__range").agg(F.sum("__n").alias("__n"))
    ranges = ranges.select("__range", F.coalesce(F.sum("__n").over(before(Window.orderBy("__range"))), F.lit(0)).alias("__start"))
    within = F.sum("__n").over(before(Window.partitionBy("__range").orderBy("__hash", "group_id")))
    line = line.join(F.broadcast(ranges), "__range").withColumn("__start", F.col("__start") + F.coalesce(within, F.lit(0)))
    split, end = F.when(is_largest, F.lit(last)), 0
    for name in others:
        end += targets[name]
        split = split.when(F.col("__start") < end, F.lit(name))
    return line.select("group_id", "n", split.otherwise(F.lit(last)).alias("split"))
