"""Near-duplicate documents by improved consistent weighted sampling (Ioffe, 2010).

A document is its set of five-word shingles, weighted by TF-IDF. Each sample picks one shingle of a
document, and two documents pick the same one with a probability equal to their weighted Jaccard
similarity. Samples are grouped into bands; documents that agree in a whole band are candidates, and
the similarity of candidates is then computed exactly from their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.llm._tables import slices
from reviewprep.llm.words import mix, windows, word_hashes
from reviewprep.operators.components import components
from reviewprep.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares a band of 5 samples with probability 0.33, so at least one of
#: 20 bands with 0.9997.
BANDS, BAND_SAMPLES = 20, 5
#: Texts meet by size in steps of this ratio; smaller steps make fewer needless pairs but more rows.
SIZE_STEP = 1.03
#: A word in more than this share of documents counts as common and gets a lower weight. A lower bound
#: would also mark the words of a large group of copies, and a copy's changes would then outweigh them.
COMMON = 0.2
#: The weight of a word that every document has; others rise to 1 as words become rarer.
LEAST_WEIGHT = 0.7
_SLOTS = 1 << 16


def common_words(docs: DataFrame) -> dict[int, float]:
    """The weight of each common word, by its hash; all other words weigh 1.

    Each task counts in how many documents a word occurs and reports the words that more than a
    hundredth of `COMMON` of its documents have, so a share is at most that much too low. There can
    be no more common words than the mean number of different words in a document over `COMMON`.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, words, counts = 0, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0

        def merged():
            every = np.concatenate([words, *waiting])
            each = np.concatenate([counts, np.ones(len(every) - len(words), np.int64)])
            unique, which = np.unique(every, return_inverse=True)
            return unique, np.bincount(which, each, len(unique)).astype(np.int64)

        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = word_hashes(part["text"])
                text = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
                waiting.append(hashes[np.unique(hashes ^ mix(text), return_index=True)[1]])
                n, size = n + part.num_rows, size + len(waiting[-1])
                if size > 2_000_000:
                    (words, counts), waiting, size = merged(), [], 0
        words, counts = merged()
        often = counts > n * COMMON / 100
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.append(words[often].view(np.int64), 0)), "documents": pa.array(np.append(counts[often], 0)), "n": pa.array(np.append(np.zeros(often.sum(), np.int64), n))})

    found = docs.select("text").mapInArrow(count, "word long, documents long, n long").groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    found = stored(found, "word-counts")
    n = found.agg(F.sum("n")).first()[0] or 0
    often = found.where(F.col("documents") > COMMON * n).select("word", "documents").toArrow()
    rarity = np.log(n / np.maximum(1, often["documents"].to_numpy())) / -np.log(COMMON)
    return dict(zip(often["word"].to_numpy().view(np.uint64).tolist(), (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.clip(rarity, 0, 1)).tolist()))


def weighted_shingles(texts: pa.Array, weights: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text in rising order of hash, their weights, and the bounds.

    A shingle weighs its number of occurrences times the mean weight of its words.
    """
    hashes, bounds = word_hashes(texts)
    known = np.sort(np.array(list(weights), np.uint64))
    weight = np.ones(len(hashes) + SHINGLE_WORDS)
    if len(known) and len(hashes):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        weight[: len(hashes)] = np.where(known[at] == hashes, np.array([weights[k] for k in known.tolist()])[at], 1.0)
    shingles, first, out = windows(hashes, bounds, SHINGLE_WORDS)
    sums = np.concatenate([[0], np.cumsum(weight)])
    weight = (sums[first + SHINGLE_WORDS] - sums[first]) / SHINGLE_WORDS
    # A short text's only shingle has fewer words; alone in its text, its weight has no effect but
    # must be the same everywhere.
    weight[np.repeat(np.diff(bounds) < SHINGLE_WORDS, np.diff(out))] = 1.0
    text = np.repeat(np.arange(len(texts)), np.diff(out))
    order = np.lexsort((shingles, text))
    shingles, weight, text = shingles[order], weight[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    times = np.diff(np.append(start, len(shingles)))
    return shingles[start], np.round(weight[start], 4) * times, np.searchsorted(text[start], np.arange(len(texts) + 1))


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random numbers r, ln c and beta of every sample for each slot that shingles hash to."""
    random = np.random.default_rng(20100101)
    shape = (BANDS * BAND_SAMPLES, _SLOTS)
    return random.gamma(2, 1, shape).astype(np.float32), np.log(random.gamma(2, 1, shape)).astype(np.float32), random.random(shape).astype(np.float32)


def band_keys(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row for each text with a key for each band; texts without words have zeros.

    Of all shingles k, sample i takes the one with the least ln a = ln c - r (t - beta + 1), where
    t = floor(ln w / r + beta). That value stands for the pair (k, t).
    """
    out, full = np.zeros((len(bounds) - 1, BANDS), np.uint64), np.flatnonzero(np.diff(bounds))
    if not len(full):
        return out
    log_weight, start = np.log(weights).astype(np.float32), bounds[full]
    picks = np.empty((BANDS * BAND_SAMPLES, len(full)), np.uint64)
    slots = [(shingles >> np.uint64(16 * i)).astype(np.uint16).astype(np.intp) for i in range(4)]
    r, log_c, beta, t = np.empty((4, len(shingles)), np.float32)
    for i, draws in enumerate(zip(*_draws())):
        for values, drawn in zip((r, log_c, beta), draws):
            np.take(drawn, slots[i % 4], out=values, mode="clip")
        np.divide(log_weight, r, out=t)
        t += beta
        np.floor(t, out=t)
        t -= beta
        t += 1
        t *= r
        log_c -= t
        picks[i] = np.minimum.reduceat(log_c, start).view(np.uint32)
    for band in range(BANDS):
        key = np.full(len(full), band + 1, np.uint64)
        for pick in picks[band * BAND_SAMPLES : (band + 1) * BAND_SAMPLES]:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + pick)
        out[full, band] = key
    return out


def similarity(a: pa.Array, b: pa.Array, weights: dict[int, float]) -> np.ndarray:
    """The weighted Jaccard similarity of each text in ``a`` to the one beside it in ``b``."""
    sides = []
    for texts in (a, b):
        shingles, weight, bounds = weighted_shingles(texts, weights)
        sides.append((shingles ^ mix(np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))), weight, bounds))
    total = sum(np.diff(np.concatenate([[0], np.cumsum(weight)])[bounds]) for _, weight, bounds in sides)
    _, left, right = np.intersect1d(sides[0][0], sides[1][0], assume_unique=True, return_indices=True)
    pair = np.searchsorted(sides[0][2], left, "right") - 1
    shared = np.bincount(pair, np.minimum(sides[0][1][left], sides[1][1][right]), len(a))
    return shared / np.maximum(total - shared, 1e-12)


def _similar(pairs: DataFrame, texts: DataFrame, weights: dict[int, float], least: float) -> DataFrame:
    """The pairs (a, b) of text ids whose texts are at least this similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", "text_b"):
                yield part.select(["a", "b"]).filter(pa.array(similarity(part["text_a"], part["text_b"], weights) >= least))

    of = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def rare_shingle_buckets(texts: DataFrame, weights: dict[int, float], least: float) -> DataFrame:
    """Buckets of ``texts`` (node, text) in which all pairs with a similarity of ``least`` meet.

    Order every text's shingles from rare to frequent. Two texts of weights w and v can only be similar
    if they share at least (w + v) least / (1 + least), so their rarest common shingle comes before
    either text has less than that left. A text is thus listed under its first shingles only, and for
    each under the sizes that a similar and not larger text can have there. It is ``own`` where that
    size is its own; each similar pair meets in a bucket that one of the two owns. Texts with a common
    core that differ too much never meet.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, weight, bounds = weighted_shingles(part["text"], weights)
                node = np.repeat(part["node"].to_numpy(), np.diff(bounds))
                yield pa.RecordBatch.from_pydict({"node": node, "shingle": shingles.view(np.int64), "weight": weight})

    found = stored(texts.select("node", "text").mapInArrow(spread, "node long, shingle long, weight double"), "shingles")
    ranked = found.join(found.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle")
    text = Window.partitionBy("node")
    onward = text.orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.select("node", "shingle", "texts", F.sum("weight").over(text).alias("size"), F.sum("weight").over(onward).alias("rest"))
    # The tolerance covers sums that round differently.
    largest = F.col("rest") * (1 + 1 / least) * (1 + 1e-6) - F.col("size")
    step = lambda size: F.floor(F.log(size) / float(np.log(SIZE_STEP)))
    smallest = F.col("size") * least * (1 - 1e-6)
    listed = ranked.where("texts > 1").withColumn("largest", F.least("size", largest)).where(F.col("largest") >= smallest)
    listed = listed.select("node", "shingle", step(F.col("size")).alias("own"), F.explode(F.sequence(step(smallest), step(F.col("largest")))).alias("step"))
    return listed.select(F.xxhash64("shingle", "step").alias("bucket"), "node", (F.col("own") == F.col("step")).alias("own"))


def _unfinished(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes and an owner, with the size of their class there."""
    members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = members.groupBy("bucket", "root").agg(F.count("*").alias("alike"), F.max("own").alias("owned"))
    mixed = classes.groupBy("bucket").agg(F.count("*").alias("classes"), F.max("owned").alias("owned")).where("owned and classes > 1")
    classes = classes.drop("owned").join(mixed.select("bucket"), "bucket")
    return stored(members.join(classes, ["bucket", "root"]), "bucket-members")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id and class_id.

    Documents linked by a similarity of ``least`` or more, directly or through others, form a class,
    named by its smallest doc_id. Equal texts are one node of that graph. Texts without a word, null
    ones too, are classes of their own. A null doc_id is not allowed.

    In each band the members of a bucket are compared with a hub, not with each other. The hub is the
    member that shares most buckets with others, as the original of many copies does. Texts whose
    buckets still hold several classes meet again in the buckets of `rare_shingle_buckets`, where few
    pairs are in vain. Hubs then come from the smallest classes of a bucket, more from round to round,
    until every bucket is one class or all its texts have been hubs.
    """
    weights = common_words(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys = band_keys(*weighted_shingles(part["text"], weights)).view(np.int64)
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["h"], part["g"], bands], ["doc_id", "h", "g", "bands"])

    hashed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("g"))
    signed = stored(hashed.mapInArrow(sign, "doc_id long, h long, g long, bands array<long>"), "signatures")
    some = F.col("bands")[0] != 0
    nodes = stored(signed.where(some).groupBy("h", "g").agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")), "distinct-texts")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    degree = stored(members.groupBy("node").agg(F.sum("count").alias("degree")), "degrees")
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(degree.select("node"), "node"), "candidate-texts")

    roots = nodes.select("node", F.col("node").alias("root"))
    members = _unfinished(members.select("bucket", "node", F.lit(True).alias("own")), roots)
    links = compared = None
    hubs_each = 1
    while not members.isEmpty():
        part = F.pmod(F.xxhash64("node"), F.lit(hubs_each)).alias("part")
        first = F.max(F.struct(-F.col("alike"), "degree", "node", "root", "own")).alias("hub")
        hubs = members.join(degree, "node").groupBy("bucket", part).agg(first)
        hubs = stored(hubs.select("bucket", F.col("hub.node").alias("hub"), F.col("hub.root").alias("hub_root"), F.col("hub.own").alias("hub_own")), "hubs")
        pairs = members.join(hubs, "bucket").where("root <> hub_root and (own or hub_own)")
        pairs = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        pairs = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "candidate-pairs")
        compared = pairs if compared is None else compared.union(pairs)
        found = stored(_similar(pairs, texts, weights, least), "links")
        links = found if links is None else links.union(found)
        if not found.isEmpty():
            roots = components(links)
        # A hub has met its whole bucket.
        members = members.select("bucket", "node", "own").join(hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti")
        if hubs_each == 1:
            waiting = _unfinished(members, roots).select("node").distinct()
            members = rare_shingle_buckets(texts.join(waiting, "node", "left_semi"), weights, least)
        members = _unfinished(members, roots)
        hubs_each *= 4

    node_of = signed.select("doc_id", "h", "g", some.alias("some")).join(nodes.select("h", "g", "node"), ["h", "g"], "left")
    node_of = node_of.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    return node_of.select("doc_id", F.coalesce("node", "doc_id").alias("class_id"))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document: doc_id and class_id."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
