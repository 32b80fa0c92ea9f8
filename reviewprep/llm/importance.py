"""Importance resampling: draw the documents whose words are most typical of a target collection.

Each document is weighed by how much likelier its hashed features are in the target than in the corpus,
and the draw is random in proportion to those weights (Gumbel top-k).

Corpora repeat many lines. Texts are therefore cut at newlines, each distinct line's features are counted
once and multiplied by how often the line occurs, and only runs of words that go over a line's end are
counted text by text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.llm._tables import slices
from reviewprep.llm.words import text_bytes, word_spans
from reviewprep.storage import stored

#: Bytes of words: digits, letters (A-Z in lower case) and all of other alphabets. The rest separates words.
_WORD_BYTES = np.full(256, ord(" "), np.uint8)
_WORD_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
_WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
_WORD_BYTES[0x61:0x7B] = np.arange(0x61, 0x7B)
_WORD_BYTES[0x80:] = np.arange(0x80, 0x100)
#: What a byte does to a CRC-32 (reversed polynomial).
_CRC_STEPS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_STEPS = (_CRC_STEPS >> 1) ^ np.where(_CRC_STEPS & 1, np.uint32(0xEDB88320), np.uint32(0))
#: Longer features are hashed one at a time.
_SHORT = 64


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``: a step for all spans at once, as far as they reach."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    order = order[np.searchsorted(-lengths[order], -_SHORT) :]
    at, reach = starts[order], lengths[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for i in range(int(reach[0]) if len(reach) else 0):
        k = np.searchsorted(-reach, -i)
        crc[:k] = _CRC_STEPS[(crc[:k] ^ data[at[:k] + i]) & 0xFF] ^ (crc[:k] >> np.uint32(8))
    out = np.empty(len(starts), np.uint32)
    out[order] = ~crc
    for i in np.flatnonzero(lengths > _SHORT):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    return out


def feature_hashes(texts: pa.Array, max_words: int, across_lines: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every feature, the number of its text, and the words of each text.

    A feature is a run of 1 to ``max_words`` words joined by one space. With ``across_lines`` only runs
    that go over the end of a line are given. Null texts have none.
    """
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint32), np.zeros(0, int), np.zeros(len(texts), int)
    data = _WORD_BYTES[raw]
    starts, ends, words = word_spans(data, bounds)
    counts, text = np.diff(words), np.repeat(np.arange(len(texts)), np.diff(words))
    line = np.searchsorted(np.flatnonzero(raw == ord("\n")), starts)
    # All words again, one space apart, so that each run of words is one span.
    lengths = ends - starts
    joined = np.full(int(lengths.sum()) + len(starts), ord(" "), np.uint8)
    joined[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(starts)), lengths)] = data[data != ord(" ")]
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    hashes, owners = [], []
    for n in range(2 if across_lines else 1, max_words + 1):
        last = np.arange(n - 1, len(starts))
        first = last - n + 1
        whole = text[first] == text[last]
        if across_lines:
            whole &= line[first] != line[last]
        hashes.append(crc32_spans(joined, starts[first[whole]], ends[last[whole]]))
        owners.append(text[first[whole]])
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, int), counts
    return np.concatenate(hashes), np.concatenate(owners), counts


def feature_counts(docs: DataFrame, max_words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket (CRC-32 modulo ``buckets``).

    Each distinct line is hashed once. One row a bucket reaches the driver.
    """

    def count(across_lines: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(buckets, np.int64)
            for batch in batches:
                for part in slices(batch, "text"):
                    hashes, text, _ = feature_hashes(part["text"], max_words, across_lines)
                    times = part["times"].to_numpy()[text]
                    total += np.bincount(hashes % np.uint32(buckets), times, buckets).astype(np.int64)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

        return run

    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    found = lines.mapInArrow(count(False), "bucket int, n long")
    if max_words > 1:
        texts = docs.where("text is not null").select("text", F.lit(1).cast("long").alias("times"))
        found = found.union(texts.mapInArrow(count(True), "bucket int, n long"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of its share in the target over that in the corpus, floored.

    Each bucket counts as one feature more than it has, so empty ones have a gain too.
    """
    corpus, target = corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, max_words: int = 1) -> DataFrame:
    """For each document: doc_id, n_words, n_features, and weight, the floored mean gain of its features.

    Lines that a batch of texts repeats are hashed once. Documents without a feature weigh 0.
    """
    size = np.uint32(len(gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part["text"], "")
                cut = pc.split_pattern(texts, "\n")
                lines = cut.flatten().dictionary_encode()
                hashes, owner, words = feature_hashes(lines.dictionary, max_words)
                of_line = np.zeros((len(lines.dictionary), 3), np.int64)
                np.add.at(of_line[:, 0], owner, gains[hashes % size])
                of_line[:, 1] = np.bincount(owner, minlength=len(of_line))
                of_line[:, 2] = words
                sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(of_line[lines.indices.to_numpy()], axis=0)])
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
                gain, features, words = (sums[bounds[1:]] - sums[bounds[:-1]]).T
                if max_words > 1:
                    hashes, owner, _ = feature_hashes(texts, max_words, True)
                    np.add.at(gain, owner, gains[hashes % size])
                    features = features + np.bincount(owner, minlength=len(features))
                weight = gain // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """``weighted`` with a random ``score`` around each weight and the ``rank`` of the drawn documents.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded
    down: those with the highest scores, ties to smaller ids. The noise comes from a hash of seed and
    id, so the same documents always give the same draw. Others have no rank.

    Scores are whole numbers in a range of some tens of thousands, so their counts are few however many
    documents there are; they tell how many documents come before those of each score.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    able = F.col("n_words") >= least_words
    scored = stored(weighted.withColumn("score", (F.col("weight") + noise).cast("long")), "scored-documents")
    counts = sorted(scored.where(able).groupBy("score").count().collect(), reverse=True)
    drawn = sum(n for _, n in counts) * percent // 100
    ahead = np.cumsum([0, *(n for _, n in counts)]).tolist()
    ahead = scored.sparkSession.createDataFrame([(score, n) for (score, _), n in zip(counts, ahead) if n < drawn], "score long, ahead long")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score", able).orderBy("doc_id"))
    ranked = scored.join(F.broadcast(ahead), "score", "left").withColumn("rank", F.when(able & (place <= drawn), place).cast("long"))
    return ranked.select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of ``docs`` so that their words resemble those of ``target``.

    Both have a ``text``; other columns are not read, but for doc_id. A row for each document: doc_id,
    n_words, n_features, weight, score, and rank (null: not drawn). Null and empty texts have no features
    and weigh 0. Without a target all documents have nearly equal chances.
    """
    gains = feature_gains(feature_counts(docs, max_words, buckets), feature_counts(target, max_words, buckets))
    return draw(document_weights(docs, gains, max_words), percent, least_words, seed)


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of all documents with at least 20 words, by how typical their words are of the benchmark."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
