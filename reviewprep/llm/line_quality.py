"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is good or bad. What speaks for either are measures of the line and of the
lines beside it, and the label of the line before. Forward and backward passes give each line's
probability of being good; a document's score is their mean, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm._tables import rows_of, slices
from reviewprep.llm.words import mix, span_hashes, text_bytes, windows, word_spans

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOPS = np.isin(_BYTES, list(b".,;:?'\"-()"))
_SIGNS = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_DIGIT & ~((_BYTES >= 97) & (_BYTES <= 122)) & ~_STOPS
#: Labelled documents that the model is fitted on at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8000


def _repeated(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once in its text."""
    _, which, count = np.unique(values ^ mix(text.astype(np.uint64)), return_inverse=True, return_counts=True)
    return count[which] > 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, its length in bytes, and each text's bounds in the lines."""
    data, bounds = text_bytes(texts)
    starts, ends, words = word_spans(data, bounds) if len(data) else (np.zeros(0, int),) * 3
    if not len(starts):
        return np.zeros((0, 3 * 13 + 1), np.float32), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    first = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    first = first[first < len(data)]
    size = np.diff(np.append(first, len(data)))
    word = np.searchsorted(starts, np.append(first, len(data)))
    n_words = np.diff(word)
    share = lambda kind: np.add.reduceat(kind[data], first, dtype=np.int32) / size

    hashes = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(words))
    triples, at, triple_bounds = windows(hashes, words, 3)
    again = np.zeros(len(starts), np.int32)
    again[at] = _repeated(triples, np.repeat(np.arange(len(texts)), np.diff(triple_bounds)))
    same = np.zeros(len(starts), np.int32)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    mean = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[word]) / np.maximum(n_words, 1)

    length = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[word]) / np.maximum(n_words, 1)
    upper, digits, signs, repeats = share(_UPPER), share(_DIGIT), share(_SIGNS), mean(again)
    own = [upper, digits, signs, share(_STOPS), repeats, mean(same), np.minimum(length / 10, 3), np.log1p(n_words) / 5]
    own += [upper > 0.4, signs > 0.05, repeats > 0.3, length > 8.5, n_words < 3]
    full = n_words > 0
    own = np.stack(own, axis=1).astype(np.float32)[full]
    of_text = np.searchsorted(bounds, first, "right")[full] - 1
    beside = np.zeros((2, *own.shape), np.float32)
    joined = (of_text[1:] == of_text[:-1])[:, None]
    beside[0, 1:], beside[1, :-1] = own[:-1] * joined, own[1:] * joined
    features = np.concatenate([own, *beside, np.ones((len(own), 1), np.float32)], axis=1)
    return features, size[full], np.searchsorted(of_text, np.arange(len(texts) + 1))


class LineModel:
    """The random field: ``weights`` of the features for a good line, and ``links[a, b]`` for a line
    of label b after one of label a (0 bad, 1 good)."""

    def __init__(self, weights: np.ndarray, links: np.ndarray):
        self.weights, self.links = weights, links

    def _carry(self, odds: np.ndarray, links: np.ndarray) -> np.ndarray:
        """Log-odds that one line's label, known with log-odds ``odds``, gives to its neighbour."""
        return np.logaddexp(links[0, 1], odds + links[1, 1]) - np.logaddexp(links[0, 0], odds + links[1, 0])

    def passes(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every line the log-odds of good: from itself alone, from it and all before it, and
        from all after it. Texts are walked side by side, line by line."""
        own = (features @ self.weights).astype(np.float64)
        before, after = own.copy(), np.zeros(len(own))
        n = np.diff(bounds)
        order = np.argsort(-n, kind="stable")
        starts, n = bounds[:-1][order], n[order]
        open_texts = np.searchsorted(-n, -np.arange(1, (n[0] if len(n) else 0) + 1), "right")
        for i, k in enumerate(open_texts[1:], 1):
            at = starts[:k] + i
            before[at] += self._carry(before[at - 1], self.links)
        for i, k in reversed(list(enumerate(open_texts[1:], 1))):
            at = starts[:k] + i
            after[at - 1] = self._carry(after[at] + own[at], self.links.T)
        return own, before, after

    def good(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability that each line is good."""
        _, before, after = self.passes(features, bounds)
        return 1 / (1 + np.exp(-np.clip(before + after, -500, 500)))

    @classmethod
    def fit(cls, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 150, decay: float = 1e-3) -> LineModel:
        """Fit by maximum likelihood with a squared penalty; a text's label holds for its lines.

        Texts count alike, whatever their number of lines.
        """
        n = np.diff(bounds)
        label = np.repeat(labels, n)
        share = np.repeat(1 / np.maximum(n, 1), n) / max(1, len(n))
        later = np.flatnonzero(np.repeat(np.arange(len(n)), n)[1:] == np.repeat(np.arange(len(n)), n)[:-1]) + 1
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[later - 1], label[later]), share[later])
        model = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        moments = np.zeros((2, features.shape[1] + 4))
        for step in range(1, steps + 1):
            own, before, after = model.passes(features, bounds)
            good = 1 / (1 + np.exp(-np.clip(before + after, -500, 500)))
            gradient = features.T @ ((label - good) * share) - decay * model.weights
            pairs = np.stack([model.links[a, b] + a * before[later - 1] + b * (own[later] + after[later]) for a in (0, 1) for b in (0, 1)])
            pairs = np.exp(pairs - pairs.max(axis=0)) if len(later) else pairs
            expected = (pairs / pairs.sum(axis=0) * share[later]).sum(axis=1).reshape(2, 2)
            gradient = np.concatenate([gradient, (seen - expected - 10 * decay * model.links).ravel()])
            moments = np.array([[0.9], [0.99]]) * moments + np.array([[0.1], [0.01]]) * np.stack([gradient, gradient**2])
            move = 0.2 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            model = cls(model.weights + move[:-4], model.links + move[-4:].reshape(2, 2))
        return model


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on at most ``documents`` labelled rows.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1, others are ignored).
    Without a labelled document every line is good with probability 1/2.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").toArrow()
    if not rows.num_rows:
        return LineModel(np.zeros(line_features(pa.array([""]))[0].shape[1]), np.zeros((2, 2)))
    parts = [line_features(part["text"]) for part in rows_of(rows, "text")]
    lines = np.concatenate([np.diff(bounds) for _, _, bounds in parts])
    return LineModel.fit(np.concatenate([features for features, _, _ in parts]), np.concatenate([[0], np.cumsum(lines)]), rows["quality"].to_numpy())


def with_score(docs: DataFrame, model: LineModel) -> DataFrame:
    """The doc_id and quality score (0 to 1) of each document; without a word the score is 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, size, bounds = line_features(part["text"])
                sums = np.concatenate([[0], np.cumsum(size)])[bounds]
                good = np.concatenate([[0], np.cumsum(size * model.good(features, bounds))])[bounds]
                mean = np.clip(np.diff(good) / np.maximum(np.diff(sums), 1), 0, 1)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(mean)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of all documents, by a model fitted on labelled ones that are not held out.

    A document is held out if the CRC-32 of its id, as text, leaves 1 when divided by 3.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    model = train(docs, labels)
    return with_score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
