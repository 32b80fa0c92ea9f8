"""SimHash fingerprints of documents, and the search for fingerprints that differ in few bits.

The terms of a text are its five-word shingles. Each term's hash votes for or against every bit of
the fingerprint, with the number of the term's occurrences as its weight. Texts that share most
terms get fingerprints that agree in most bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewprep.llm._tables import slices
from reviewprep.llm.words import windows, word_hashes
from reviewprep.storage import stored

SHINGLE_WORDS = 5
#: Blocks that two fingerprints must share to meet in a table.
SHARED_BLOCKS = 3


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for a text without words."""
    terms, _, bounds = windows(*word_hashes(texts), shingle_words)
    out, full = np.zeros(len(texts), np.int64), np.flatnonzero(np.diff(bounds))
    if len(full):
        bits = np.unpackbits(terms.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, bounds[full], axis=0, dtype=np.int32)
        majority = 2 * votes > np.diff(bounds)[full][:, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column in ``columns`` (text column: new column)
    instead of the text. A null text counts as empty."""
    rest = [f for f in docs.schema.fields if f.name not in columns]
    schema = StructType([*rest, *[StructField(name, LongType()) for name in columns.values()]])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                found = [pa.array(simhash(part[text])) for text in columns]
                yield pa.RecordBatch.from_arrays([*[part[f.name] for f in rest], *found], schema.fieldNames())

    return docs.mapInArrow(fingerprint, schema)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term counts, from 0 (unrelated) to 1 (equal)."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * (np.pi / 64)))


def close_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a queried fingerprint and one that differs from it in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; the result has ``fingerprint`` (of the query) and
    ``found``, each pair once, equal ones included. The 64 bits are cut into ``radius`` + 3 blocks.
    Fingerprints within the radius agree in three blocks at least, so there is a table for each
    choice of three blocks, keyed by those blocks. A pair counts only in the first table that it
    meets in. Nulls are close to nothing.
    """
    edges = np.linspace(0, 64, radius + SHARED_BLOCKS + 1).round().astype(int).tolist()
    masks = [((1 << b) - (1 << a)) - ((1 << 64) if b == 64 else 0) for a, b in zip(edges, edges[1:])]
    tables = list(combinations(range(len(masks)), SHARED_BLOCKS))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        kept = [F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(sum(masks[b] for b in t))).alias("blocks")) for i, t in enumerate(tables)]
        rows = df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return rows.select(name, F.explode(F.array(*kept)).alias("key")).select(name, "key.*")

    differs = F.col("query").bitwiseXOR(F.col("found"))
    equal = F.concat(*[F.when(differs.bitwiseAND(F.lit(m)) == 0, F.array(F.lit(i))).otherwise(F.array().cast("array<int>")) for i, m in enumerate(masks)])
    first = F.element_at(F.array(*[F.array(*map(F.lit, t)) for t in tables]), F.col("table") + 1)
    near = keyed(queries, "query").join(keyed(fingerprints, "found"), ["table", "blocks"]).where(F.bit_count(differs) <= radius)
    return near.where(F.slice(equal, 1, SHARED_BLOCKS) == first).select(F.col("query").alias("fingerprint"), "found")


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint documents beside an edited text and the next document of each.

    ``docs`` has doc_id, text, edited (a changed copy of the text) and next_id (another document). One
    row for each document: doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (hex),
    near_edited and near_next (likeness of the fingerprint to that of the edited text and of the next
    document), and close_documents: for ids divisible by 50, how many other documents have a
    fingerprint within 3 bits, else null.
    """
    facts = docs.select("doc_id", "next_id", "text", "edited", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"))
    prints = stored(with_fingerprints(facts, {"text": "fingerprint", "edited": "edited_fingerprint"}), "fingerprints")
    queried = F.col("doc_id") % 50 == 0
    sizes = prints.groupBy(F.col("fingerprint").alias("found")).count()
    near = close_fingerprints(prints.where(queried), prints).join(sizes, "found")
    close = near.groupBy("fingerprint").agg((F.sum("count") - 1).alias("close")).withColumn("queried", F.lit(True))
    after = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
    return (
        prints.withColumn("queried", queried)
        .join(after, "next_id", "left")
        .join(close, ["fingerprint", "queried"], "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            text("fingerprint"),
            text("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
            F.col("close").alias("close_documents"),
        )
    )
