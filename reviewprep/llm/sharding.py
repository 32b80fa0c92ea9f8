"""K-d tree sharding: documents that resemble each other in their metadata share a shard.

The corpus is halved again and again. Each part is cut at its weighted median, by bytes, along the
metadata dimension in which it is widest, until its parts reach the wanted size. All shards end up
with nearly the same number of bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.llm._tables import fresh_name
from reviewprep.storage import stored

#: A place along a dimension has the row's value in its upper bits and a hash of its id in the lower.
VALUE_BITS, TIE_BITS = 28, 32
#: Bits of the median's place that one pass over the places settles.
STEP_BITS = 15
#: Rows that are numbered together when documents get their slot in a shard.
SLOT_ROWS = 50_000


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus 1; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def category(name: str) -> Column:
    """A text column as a dimension: equal values share one place; null is a value of its own."""
    return F.coalesce(F.shiftrightunsigned(F.xxhash64(name), 64 - VALUE_BITS), F.lit(0))


def _of_node(values: dict[int, int], node: str) -> Column:
    """The value for the node in column ``node``, from one array that ships with the plan."""
    array = np.zeros(max(values) + 1, np.int64)
    array[list(values)] = list(values.values())
    return F.element_at(F.lit(array), F.col(node) + 1)


def _widest(rows: DataFrame, n: int) -> dict[int, int]:
    """For each node, the dimension whose values spread most, relative to the whole corpus."""
    spread = [F.stddev_pop(F.shiftright(f"p{i}", TIE_BITS).cast("double")) for i in range(n)]
    whole = rows.agg(*spread).first()
    share = lambda own: [x / w if x and w else 0.0 for x, w in zip(own, whole)]
    return {node: int(np.argmax(share(own))) for node, *own in rows.groupBy("node").agg(*spread).collect()}


def _medians(rows: DataFrame) -> dict[int, int]:
    """The weighted median of ``place`` in each node, found digit by digit.

    A pass sums the weights by the next digit, among the rows that agree with all digits found so
    far, and returns one row for each node.
    """
    total = dict(rows.groupBy("node").agg(F.sum("weight")).collect())
    found, below, upto = (dict.fromkeys(total, 0) for _ in range(3))
    to_digit = Window.partitionBy("node").orderBy("digit")
    for shift in range(VALUE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        digit = F.shiftright("place", shift).bitwiseAND((1 << STEP_BITS) - 1)
        inside = F.shiftright("place", shift + STEP_BITS) == _of_node(found, "node")
        sums = rows.where(inside).groupBy("node", digit.alias("digit")).agg(F.sum("weight").alias("w"))
        reached = sums.withColumn("sum", F.sum("w").over(to_digit) + _of_node(below, "node")).where(2 * F.col("sum") >= _of_node(total, "node"))
        for node, (d, after, w) in reached.groupBy("node").agg(F.min(F.struct("digit", "sum", "w"))).collect():
            found[node], below[node], upto[node] = found[node] << STEP_BITS | d, after - w, after
    # The row at the median goes to the half that its weight fills better.
    return {k: found[k] - (total[k] - 2 * below[k] < 2 * upto[k] - total[k]) for k in total}


def kd_shards(docs: DataFrame, target_bytes: int, dimensions: list[Column], size: Column, key: str = "doc_id") -> DataFrame:
    """``docs`` with a ``shard`` number from 0 and a ``slot``, gapless from 0 in each shard.

    The corpus is halved until its parts are as near to ``target_bytes`` as halving gets them, so
    there is a power of two of shards. ``dimensions`` are whole numbers from 0 to 2 ** 28 - 1 (larger
    ones count as the largest, nulls as 0). Where rows are equal in one, a hash of ``key`` decides:
    a value or a group of copies that fills several shards is divided among them. Only rows with the
    same ``key`` and the same metadata stay together. An empty table gives an empty table.
    """
    node, bucket, base = (fresh_name(docs, n) for n in ("node", "bucket", "base"))
    names = [fresh_name(docs, f"p{i}") for i in range(len(dimensions))]
    tie = F.shiftrightunsigned(F.xxhash64(key), 64 - TIE_BITS)
    largest = F.lit((1 << VALUE_BITS) - 1)
    places = [F.shiftleft(F.least(F.coalesce(d.cast("long"), F.lit(0)), largest), TIE_BITS).bitwiseOR(tie) for d in dimensions]

    rows = stored(docs.select(size.alias("weight"), *[p.alias(f"p{i}") for i, p in enumerate(places)]), "shard-places")
    total, count = rows.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    rows = rows.withColumn("node", F.lit(0))
    placed = docs.withColumns(dict(zip(names, places))).withColumn(node, F.lit(0))
    halvings = max(0, round(np.log2(max(total, 1) / target_bytes)))
    for _ in range(halvings if count else 0):
        widest = _widest(rows, len(dimensions))
        along = lambda columns, at: F.element_at(F.array(*columns), (_of_node(widest, at) + 1).cast("int"))
        rows = rows.withColumn("place", along([f"p{i}" for i in range(len(dimensions))], "node"))
        cuts = _medians(rows)
        rows = rows.withColumn("node", F.col("node") * 2 + (F.col("place") > _of_node(cuts, "node")).cast("int"))
        placed = placed.withColumn(node, F.col(node) * 2 + (along(names, node) > _of_node(cuts, node)).cast("int"))

    # Slots: rows are numbered in buckets of a shard, from where the buckets before them end.
    buckets = max(1, round(count / SLOT_ROWS / 2**halvings))
    of_row = lambda place: F.pmod(F.col(place), F.lit(buckets))
    before = Window.partitionBy(node).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(F.col("node").alias(node), of_row("p0").alias(bucket)).count()
    bases = sizes.select(node, bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base))
    own = F.row_number().over(Window.partitionBy(node, bucket).orderBy(key)) - 1
    numbered = placed.withColumn(bucket, of_row(names[0])).withColumn("slot", own.cast("long")).join(bases, [node, bucket])
    return numbered.select(*docs.columns, F.col(node).alias("shard"), (F.col("slot") + F.col(base)).alias("slot"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes, by language, source and length.

    One row for each document: doc_id, size (bytes of the text plus 1), text_crc32, law (``bytes``:
    what the shards have in equal parts), shard, slot and grown_shard (null: adding a shard deals all
    documents anew).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    total = docs.agg(F.coalesce(F.sum(text_size()), F.lit(1))).first()[0]
    length = (F.log2(text_size()) * 1_000_000).cast("long")
    sharded = kd_shards(docs, max(1, total // 8), [category("lang"), category("source"), length], text_size())
    return sharded.select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
