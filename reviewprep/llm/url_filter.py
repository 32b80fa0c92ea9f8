"""URL filters: a few rules by host and path, and long lists of blocked hosts without a join.

A list is held as a cascade of Bloom filters. The first encodes the listed hosts; the second those hosts
of the corpus that the first takes for listed by mistake; the third the listed ones that the second
catches; and so on until no host of the corpus is mistaken. Every host of the corpus therefore gets the
right answer, from a few bits for each listed one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm._tables import fresh_name
from reviewprep.llm.words import mix
from reviewprep.storage import stored

#: Bits of a filter for each key that it encodes, and the bits that a key sets: 1 in 120 others passes.
BITS_PER_KEY, BITS_SET = 10, 7
#: A cascade encodes about so many listed keys; longer lists are divided. This bounds what is broadcast.
KEYS_PER_CASCADE = 10_000_000

#: Decisions for a host with all its subdomains, by the start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Parts of host names that mark advertising, betting, adult, drug and spam sites.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    out = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _places(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits that each key sets in the filter of a level, a row for each key."""
    start = mix(a + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
    step = mix(b ^ start)
    return (start[:, None] + np.arange(BITS_SET, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


def _passes(a: np.ndarray, b: np.ndarray, level: int, words: np.ndarray) -> np.ndarray:
    places = _places(a, b, level, 64 * len(words))
    return (words[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).all(axis=1)


def _hashes(key: str) -> list[Column]:
    """128 bits that stand for a key."""
    return [F.xxhash64(F.lit(seed), F.col(key)) for seed in (1, 2)]


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[c].to_numpy().view(np.uint64) for c in ("a", "b")]


def _encode(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The filter of ``keys``, in words of 64 bits. Bits of a word are joined before they are shuffled."""
    size = -(-count * BITS_PER_KEY // 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.sort(_places(*_columns(batch), level, 64 * size).ravel())
            word, first = np.unique(places >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), first) if len(first) else places
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    out = np.zeros(size, np.uint64)
    found = keys.select("a", "b").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """The filters that tell the listed of ``keys`` (a, b: hashes of a key; listed) from the others.

    Each level is built from the keys that pass all levels before it, which soon are few.
    """
    levels: list[np.ndarray] = []
    while True:
        left = dict(keys.groupBy("listed").count().collect())
        encoded = len(levels) % 2 == 0
        if not left.get(encoded):
            return levels
        words = _encode(keys.where(F.col("listed") == encoded), len(levels), left[encoded])

        def passing(batches: Iterator[pa.RecordBatch], level: int = len(levels), words: np.ndarray = words) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_passes(*_columns(batch), level, words)))

        levels.append(words)
        keys = stored(keys.mapInArrow(passing, keys.schema), "cascade-keys")


def in_cascade(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Whether each key is listed: the first filter that it fails, or the last of all, decides."""
    listed, open_ = np.full(len(a), len(levels) % 2 == 1), np.arange(len(a))
    for level, words in enumerate(levels):
        passed = _passes(a[open_], b[open_], level, words)
        listed[open_[~passed]] = level % 2 == 1
        open_ = open_[passed]
    return listed


def _checker(spark: SparkSession, levels: list[np.ndarray]) -> Callable[..., Column]:
    shared = spark.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(in_cascade(a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64), shared.value))

    return check


def with_listed(df: DataFrame, key: str, listed: DataFrame, column: str = "listed") -> DataFrame:
    """``df`` with a boolean ``column``: whether ``key`` is among the keys in the first column of ``listed``.

    Null keys are never listed. ``df`` is read twice, first for its distinct keys, but is never shuffled.
    Lists of more than ``KEYS_PER_CASCADE`` keys are checked part by part, one pass over ``df`` for each,
    so no more than one cascade (about 15 MB) is held at a time.
    """
    a, b = _hashes("key")
    listed = listed.select(F.col(listed.columns[0]).alias("key"), F.lit(True).alias("listed"))
    known = df.select(F.col(key).alias("key")).distinct().withColumn("listed", F.lit(False))
    keys = known.unionByName(listed).where("key is not null").groupBy("key").agg(F.max("listed").alias("listed"), F.min("listed").alias("absent"))
    # Listed keys that the corpus lacks need no bits.
    keys = stored(keys.where("not absent").select(a.alias("a"), b.alias("b"), "listed"), "url-keys")
    parts = keys.where("listed").count() // KEYS_PER_CASCADE + 1
    out = df.withColumn(column, F.lit(False))
    for part in range(parts):
        check = _checker(df.sparkSession, build_cascade(keys.where(F.pmod("a", F.lit(parts)) == part)))
        a, b = _hashes(key)
        own = F.col(key).isNotNull() & (F.pmod(a, F.lit(parts)) == part)
        out = out.withColumn(column, F.col(column) | (own & check(a, b)))
        out = stored(out, "checked-keys") if parts > 1 else out
    return out


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block") for their ``url``.

    The longest matching rule decides; without one, hosts in the first column of ``blocked`` are blocked
    and all others allowed. Null urls and those without ``://`` have an empty host and path. Columns of
    ``pages`` with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    listed, found = fresh_name(pages, "listed"), fresh_name(pages, "found")
    judged = with_listed(pages, "host", blocked, listed).withColumn(found, matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col(listed), "block").otherwise("allow")
    return judged.withColumns({"rule": F.col(found)["rule"], "verdict": F.coalesce(F.col(found)["verdict"], own)}).drop(listed, found)


def suspicious_hosts(pages: DataFrame, words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """The distinct hosts of ``pages`` that have one of ``words`` in their name, between dots or hyphens."""
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.:-]"), F.array(*map(F.lit, words))))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its url: by rule, else by the suspicious hosts of the corpus."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, suspicious_hosts(pages)).select("page_id", "host", "path", "rule", "verdict")
