"""Mixing a corpus to target weights when domains are only known softly.

A classifier, fitted on a table of labelled documents, gives every document a probability for each
domain. Each document then gets a rate, how often it should occur in the mix, so that the expected
number of tokens of each domain meets its target. Rates are found by projected-gradient least
squares over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from reviewprep.llm._tables import rows_of, slices
from reviewprep.llm.line_quality import line_features
from reviewprep.llm.words import mix, word_hashes
from reviewprep.storage import stored

#: Labelled documents that the classifier is fitted on at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8000
#: A word is a feature if at least this many of them have it.
LEAST_DOCUMENTS = 8
#: How strongly rates are held near 1; it only settles what the targets leave open.
HOLD = 1e-3
#: The domains of labelled text, and the share of the mix's tokens that each should have.
DOMAINS = {"good": "quality = 1 and toxic = 0", "poor": "quality = 0 and toxic = 0", "toxic": "toxic = 1"}
TARGETS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different words of each text, the numbers of their texts, and the words in each text."""
    hashes, bounds = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)[1]
    return hashes[first], text[first], np.diff(bounds)


def _line_means(texts: pa.Array) -> np.ndarray:
    """The mean measures of each text's lines, and 1."""
    features, size, bounds = line_features(texts)
    width = (features.shape[1] - 1) // 3
    sums = np.concatenate([np.zeros((1, width)), np.cumsum(features[:, :width] * size[:, None], axis=0, dtype=np.float64)])[bounds]
    total = np.concatenate([[0], np.cumsum(size)])[bounds]
    return np.concatenate([np.diff(sums, axis=0) / np.maximum(np.diff(total), 1)[:, None], np.ones((len(texts), 1))], axis=1)


class DomainModel:
    """Softmax regression on the words that a text has and on measures of its lines."""

    def __init__(self, words: np.ndarray, word_weights: np.ndarray, line_weights: np.ndarray):
        self.words, self.word_weights, self.line_weights = words, word_weights, line_weights

    def _known(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        hit = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        return at[hit], text[hit]

    def _posteriors(self, at: np.ndarray, text: np.ndarray, lines: np.ndarray) -> np.ndarray:
        scores = lines @ self.line_weights
        for d in range(scores.shape[1]):
            scores[:, d] += np.bincount(text, self.word_weights[at, d], len(lines))
        scores = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each domain for each text, and the texts' numbers of words."""
        hashes, text, count = _word_features(texts)
        return self._posteriors(*self._known(hashes, text), _line_means(texts)), count

    @classmethod
    def fit(cls, parts: Iterable[pa.Array], domain: np.ndarray, domains: int, steps: int = 200, decay: float = 1e-4) -> DomainModel:
        """Fit by maximum likelihood with a squared penalty to texts, given in parts."""
        hashes, text, lines, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [_line_means(pa.array([], pa.string()))], 0
        for texts in parts:
            found, which, _ = _word_features(texts)
            hashes.append(found)
            text.append(which + n)
            lines.append(_line_means(texts))
            n += len(texts)
        hashes, text, lines = map(np.concatenate, (hashes, text, lines))
        words, documents = np.unique(hashes, return_counts=True)
        words = words[documents >= LEAST_DOCUMENTS]
        model = cls(words, np.zeros((len(words), domains)), np.zeros((lines.shape[1], domains)))
        at, text = model._known(hashes, text)
        moments = np.zeros((2, len(words) + lines.shape[1], domains))
        for step in range(1, steps + 1):
            missing = (np.eye(domains)[domain] - model._posteriors(at, text, lines)) / max(1, n)
            by_word = np.stack([np.bincount(at, missing[text, d], len(words)) for d in range(domains)], axis=1)
            gradient = np.concatenate([by_word - decay * model.word_weights, lines.T @ missing - decay * model.line_weights])
            moments = np.array([0.9, 0.99]).reshape(2, 1, 1) * moments + np.array([0.1, 0.01]).reshape(2, 1, 1) * np.stack([gradient, gradient**2])
            move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-7)
            model = cls(words, model.word_weights + move[: len(words)], model.line_weights + move[len(words) :])
        return model


def train(docs: DataFrame, labels: DataFrame, domain: Column, domains: int, documents: int = TRAINING_DOCUMENTS) -> DomainModel:
    """Fit the classifier on at most ``documents`` rows of ``labels`` (doc_id) whose ``domain``, a
    number from 0, is not null. Without any, every domain is as likely."""
    chosen = labels.select("doc_id", domain.cast("int").alias("domain")).where("domain is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain").toArrow()
    return DomainModel.fit((part["text"] for part in rows_of(rows, "text")), rows["domain"].to_numpy(), domains)


def rates(posteriors: np.ndarray, pulls: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the steps so far, given how each step pulled at the domains."""
    rate = np.ones(len(posteriors))
    for pull in pulls:
        rate = np.maximum(0.0, rate - posteriors @ pull - HOLD * (rate - 1))
    return rate


def fit_rates(scored: DataFrame, targets: np.ndarray, steps: int = 100, close: float = 1e-4) -> list[np.ndarray]:
    """The steps that take all rates from 1 to the least-squares solution.

    ``scored`` has posteriors and n_tokens; ``targets`` are tokens of each domain as shares of all
    tokens. A step moves each rate against the gradient of the squared misses, each divided by the
    domain's size, and back to 0 if it falls below. A rate follows from the document's posteriors and
    the few numbers of each step, so only those numbers pass through the driver.
    """

    def add(pulls: list[np.ndarray]) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                p = np.stack(batch["posteriors"].to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, len(targets)))
                sums = (batch["n_tokens"].to_numpy() * rates(p, pulls)) @ p
                yield pa.RecordBatch.from_pydict({"domain": pa.array(range(len(sums))), "tokens": pa.array(sums)})

        sums = dict(scored.mapInArrow(part, "domain long, tokens double").groupBy("domain").agg(F.sum("tokens")).collect())
        return np.array([sums.get(d, 0.0) for d in range(len(targets))])

    size, pulls = add([]), []
    share = size / max(size.sum(), 1)
    now = share
    for _ in range(steps):
        miss = now - targets
        if np.abs(miss).max() < close:
            break
        pulls.append(miss / np.maximum(share, 1e-9))
        before, now = now, add(pulls) / max(size.sum(), 1)
        if np.abs(now - before).max() < close / 100:
            break
    return pulls


def mix_documents(docs: DataFrame, labels: DataFrame, domains: dict[str, str], targets: dict[str, float] | Callable[[DataFrame], Sequence[float]]) -> DataFrame:
    """``docs`` with n_tokens (words), posteriors (of the domains, in their order) and rate.

    ``domains`` maps each name to the condition on ``labels`` that marks it. ``targets`` has each
    domain's share of the mix, or finds the shares, in the order of the domains, from a table with
    n_tokens and posteriors. The mix is as large as the first domain allows at a rate of 1. Texts without words, null ones too, have no tokens; their rate follows from their posteriors like any.
    A domain that the corpus lacks stays short of its target. Columns of ``docs`` that have the name
    of a new one are replaced.
    """
    docs = docs.drop("n_tokens", "posteriors", "rate")
    number = F.coalesce(*[F.when(F.expr(rule), F.lit(i)) for i, rule in enumerate(domains.values())])
    model = train(docs, labels, number, len(domains))

    def score(pulls: list[np.ndarray] | None, rest: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    posteriors, count = model.predict(part["text"])
                    found = pa.ListArray.from_arrays(np.arange(0, posteriors.size + 1, len(domains), dtype=np.int32), pa.array(posteriors.ravel()))
                    last = [] if pulls is None else [pa.array(rates(posteriors, pulls))]
                    yield pa.RecordBatch.from_arrays([*[part[c] for c in rest], pa.array(count, pa.int64()), found, *last], [*rest, "n_tokens", "posteriors", *["rate"] * len(last)])

        return run

    scores = [StructField("n_tokens", LongType()), StructField("posteriors", ArrayType(DoubleType()))]
    scored = stored(docs.select("text").mapInArrow(score(None, []), StructType(scores)), "posteriors")
    wanted = np.array(targets(scored) if callable(targets) else [targets[name] for name in domains], float)
    first = scored.agg(F.try_divide(F.sum(F.col("n_tokens") * F.col("posteriors")[0]), F.sum("n_tokens"))).first()[0] or 0.0
    pulls = fit_rates(scored, wanted * first / wanted[0] if wanted[0] else wanted)
    return docs.mapInArrow(score(pulls, docs.columns), StructType([*docs.schema.fields, *scores, StructField("rate", DoubleType())]))


def copies(rate: Column, key: str = "doc_id") -> Column:
    """How often to write a document: its rate, rounded up or down at random but always alike."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("copies"), key), 11) / float(1 << 53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_labelled_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that mix all documents to 90 % good, 8 % poor and 2 % toxic text.

    One row for each document: doc_id, n_tokens, the probability of each domain, rate and copies.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    mixed = mix_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), DOMAINS, TARGETS)
    each = [F.col("posteriors")[i].alias(name) for i, name in enumerate(DOMAINS)]
    return mixed.select("doc_id", "n_tokens", *each, "rate", copies(F.col("rate")).alias("copies"))
