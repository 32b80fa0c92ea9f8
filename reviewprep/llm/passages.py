"""Passages that documents share, also with small changes, by collinear chaining.

Documents meet by what they have in common, first by long runs of equal words, of which a short common line
has none. For what is left, seeds are windows of four words; of every four neighbouring windows the one with
the least hash is used, so any seven equal words hold a common seed. Documents that share two seeds close
together meet too. Their texts are compared: the windows that both have are chained in the order of both
texts, at a cost for gaps, and the words between and around them are aligned one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.llm._tables import slices
from reviewprep.llm.words import span_hashes, text_bytes, windows, word_hashes, word_spans
from reviewprep.storage import discard, stored

SEED_WORDS = 4
WINDOW = 4
WORD = r"[^\x20\x09-\x0D]+"
#: Documents meet by two seeds that start at least so many words apart, since many share short phrases.
LEAST_SPREAD = 12
#: Seeds so far apart lie in few short lines.
WIDE_SPREAD = 32
#: Cost of a word, in either text, that a chain passes over from one seed to the next.
GAP_COST = 0.05
#: Of common windows in a row, every so many is a link of the chain.
LINK_WORDS = 16


def seeds(texts: pa.Array, size: int = SEED_WORDS, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each seed of ``size`` words, the number of its text, and the word it starts at.

    Texts that have ``size + window - 1`` words in a row in common have a common seed there.
    """
    hashes, at, bounds = windows(*word_hashes(texts), size)
    if len(hashes) < window:
        return hashes[:0], at[:0], at[:0]
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1) + np.arange(len(hashes) - window + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = text[: len(least)] == text[window - 1 :]
    chosen = np.unique(least[inside])
    first_word = at[np.minimum(bounds[:-1], len(at) - 1)]
    return hashes[chosen], text[chosen], at[chosen] - first_word[text[chosen]]


def chains(pairs: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The best chains of seeds, given by their places in two texts; each seed is in one at most.

    A chain's places rise in both texts. It scores `SEED_WORDS` for each seed, less `GAP_COST` for
    each word between starts of neighbouring seeds in either text. Shifted by the cost of its place,
    the best chain that a seed can continue is a prefix maximum, which a Fenwick tree keeps.
    """
    pairs = sorted(set(pairs))
    ranks = {b: i + 1 for i, b in enumerate(sorted({b for _, b in pairs}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ranks) + 1)
    scores, before, waiting = [], [], []
    for i, (a, b) in enumerate(pairs):
        if waiting and pairs[waiting[0]][0] < a:
            for j in waiting:  # only seeds that start earlier in the first text can be continued
                place = GAP_COST * sum(pairs[j])
                k = ranks[pairs[j][1]]
                while k < len(tree):
                    tree[k] = max(tree[k], (scores[j] + place, j))
                    k += k & -k
            waiting = []
        best, k = (-np.inf, -1), ranks[b] - 1
        while k:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - GAP_COST * (a + b)
        scores.append(SEED_WORDS + max(0.0, gain))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(i)
    out, used = [], set()
    for i in sorted(range(len(pairs)), key=lambda i: (-scores[i], i)):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(pairs[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def alignment(a: np.ndarray, b: np.ndarray, open_end: bool = False) -> np.ndarray:
    """The steps of a best alignment of ``a`` and ``b``: words taken from each, and whether they are equal.

    With ``open_end`` it ends where ``a`` does, at the place in ``b`` that leaves the fewest changes.

    Costs are kept as differences between neighbours, a bit for each word of ``a``, so that one step of
    whole-number arithmetic handles a word of ``b`` (Myers' bit-vector algorithm).
    """
    if len(a) == len(b):
        equal = a == b
        if np.count_nonzero(equal) >= len(a) - (not open_end):  # with one changed word no other alignment is as good
            steps = np.ones((len(a), 3), int)
            steps[:, 2] = equal
            return steps
    own, other = a.tolist(), b.tolist()
    places: dict[int, int] = {}
    for i, word in enumerate(own):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(own)) - 1
    top, rising, falling, cost = (whole + 1) >> 1, whole, 0, len(own)
    rows, least, j = [(rising, falling)], cost, 0
    for n, word in enumerate(other if own else [], 1):
        same = places.get(word, 0)
        level = ((same & rising) + rising ^ rising) | same
        more, less = falling | whole & ~(level | rising), rising & level
        cost += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        same |= falling
        rising, falling = (less | ~(same | more)) & whole, more & same & whole
        rows.append((rising, falling))
        if cost < least:
            least, j = cost, n
    i, j, steps = len(own), j if open_end else len(other), []
    while i and j:
        rising, falling = rows[j][0] >> i - 1 & 1, rows[j - 1][1] >> i - 1 & 1
        step = (1, 0, 0) if rising else (0, 1, 0) if falling else (1, 1, own[i - 1] == other[j - 1])
        steps.append(step)
        i, j = i - step[0], j - step[1]
    steps += [(1, 0, 0)] * i + [(0, 1, 0)] * j
    return np.array(steps[::-1], int).reshape(-1, 3)


class Text:
    """The words of a text, given by their hashes, and where it has each window of words."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._sorted: dict[int, tuple[np.ndarray, ...]] = {}

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` words."""
        starts = np.arange(len(self.words) - size + 1)
        return span_hashes(self.words, starts, starts + size)

    def find(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """Which of the window ``hashes`` the text has, and for these the number of the window, the first of
        its places and their count, and all places by window. Sorted once for all texts it is compared with."""
        if size not in self._sorted:
            own = self.windows(size)
            order = np.argsort(own, kind="stable")
            self._sorted[size] = order, *np.unique(own[order], return_index=True, return_counts=True)
        order, found, first, count = self._sorted[size]
        at = np.minimum(np.searchsorted(found, hashes), len(found) - 1)
        had = np.flatnonzero(found[at] == hashes)
        return had, at[had], first[at[had]], count[at[had]], order


def common_windows(a: Text, b: Text) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows in ``a`` that ``b`` has too, and a place in ``b`` for each.

    Repeats in ``a`` take the places in ``b`` in turn, so repeated lines run side by side.
    """
    i, at, first, count, order = b.find(a.windows(SEED_WORDS), SEED_WORDS)
    by_window = np.argsort(at, kind="stable")
    turn = np.empty(len(i), int)
    turn[by_window] = np.arange(len(i)) - np.searchsorted(at[by_window], at[by_window])
    return i, order[first + turn % count]


def exact_passages(a: Text, b: Text, least_words: int) -> list[tuple[int, int, int, int, float]]:
    """Passages that both texts have word for word, however often and in whatever order.

    Every window of ``least_words`` words in ``a`` that ``b`` has too is covered. A passage follows ``b`` from
    the first place of its first window for as long as both go on alike.
    """
    if min(len(a.words), len(b.words)) < least_words:
        return []
    places, _, first, _, order = b.find(a.windows(least_words), least_words)
    out, i = [], 0
    while i < len(places):
        start, source = int(places[i]), int(order[first[i]])
        both = min(len(a.words) - start, len(b.words) - source)
        apart = np.flatnonzero(a.words[start : start + both] != b.words[source : source + both])
        size = int(apart[0]) if len(apart) else both
        out.append((start, start + size, source, source + size, 1.0))
        i = int(np.searchsorted(places, start + size - least_words + 1))
    return out


def split_chain(chain: list[tuple[int, int]], most: int) -> Iterator[list[tuple[int, int]]]:
    """The parts of a chain between gaps of more than ``most`` words in either text."""
    start = 0
    for k in range(1, len(chain) + 1):
        if k == len(chain) or max(chain[k][0] - chain[k - 1][0], chain[k][1] - chain[k - 1][1]) > most:
            yield chain[start:k]
            start = k


def links(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Of common windows in a row the first, the last, and some between."""
    new = np.ones(len(i), bool)
    new[1:] = (np.diff(i) != 1) | (np.diff(j) != 1)
    start = np.maximum.accumulate(np.where(new, np.arange(len(i)), 0))
    chosen = ((np.arange(len(i)) - start) % LINK_WORDS == 0) | np.append(new[1:], True)[: len(i)]
    return list(zip(i[chosen].tolist(), j[chosen].tolist()))


def best_stretch(equal: np.ndarray, least_words: int, least_equal: float) -> tuple[int, int] | None:
    """The longest stretch with the least share of equal steps that starts and ends with a seed's length of
    them. If none is long enough, one that starts and ends with an equal step and has the fewest others."""
    if len(equal) < least_words:
        return None
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 1 - least_equal, -least_equal))])
    runs = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(equal, SEED_WORDS).all(axis=1))
    if len(runs):
        ends = runs + SEED_WORDS
        most = np.maximum.accumulate(gain[ends][::-1])[::-1]
        last = ends[np.searchsorted(-most, 1e-9 - gain[runs], "right") - 1]
        longest = int((last - runs).argmax())
        if last[longest] - runs[longest] >= least_words:
            return int(runs[longest]), int(last[longest])
    first = np.where(equal, gain[:-1], np.inf)
    best = np.where(equal[least_words - 1 :], gain[least_words:] - np.minimum.accumulate(first)[: len(gain) - least_words], -np.inf)
    end = int(best.argmax())
    return (int(first[: end + 1].argmin()), end + least_words) if best[end] > -1e-9 else None


def may_have_stretch(known: np.ndarray, least_words: int, least_equal: float) -> bool:
    """Whether some ``least_words`` words or more in a row have the least share of ``known`` ones.

    Words that the other text lacks equal none of it, so without such a stretch no alignment has one.
    """
    gain = np.concatenate([[0], np.cumsum(known - least_equal)])
    return len(known) >= least_words and bool((gain[least_words:] - np.minimum.accumulate(gain)[: len(gain) - least_words]).max() > -1e-9)


def common_passages(first: Text, second: Text, least_words: int, least_equal: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of two texts, given by their words: start and end in both, and the share of equal words.

    A change spoils `SEED_WORDS` windows at most, so a passage has a least number of common ones.
    Only short chains need the words around them to be long enough. ``least_words`` words or more without
    a common window end a passage.
    """
    changes = int(least_words * (1 - least_equal) + 1e-9)
    least_common = max(1, least_words + 1 - SEED_WORDS - SEED_WORDS * changes)
    a, b = first.words, second.words
    if min(len(a), len(b)) < SEED_WORDS:
        return []
    if len(a) == len(b) >= least_words and (a == b).all():
        return [(0, len(a), 0, len(b), 1.0)]
    out = exact_passages(first, second, least_words)
    common, common_b = common_windows(first, second)
    for chain in (part for whole in chains(links(common, common_b)) for part in split_chain(whole, least_words)):
        (i, j), (k, m) = chain[0], chain[-1]
        low, high = np.searchsorted(common, [i - least_words, k + least_words])
        near = (common_b[low:high] > j - 2 * least_words) & (common_b[low:high] < m + 2 * least_words)
        if near.sum() < least_common or any(start <= i and k < end for start, end, *_ in out):
            continue
        around = least_words if k + SEED_WORDS - i < least_words else SEED_WORDS
        if around == least_words:
            own, other = slice(max(0, i - around), k + around), slice(max(0, j - 2 * around), m + 2 * around)
            if not may_have_stretch(np.isin(a[own], b[other]), least_words, least_equal):
                continue
        before = alignment(a[max(0, i - around) : i][::-1], b[max(0, j - 2 * around) : j][::-1], True)[::-1]
        after = alignment(a[k : k + around], b[m : m + 2 * around], True)
        steps = np.concatenate([before, *[alignment(a[p:r], b[q:s]) for (p, q), (r, s) in zip(chain, chain[1:])], after])
        places = np.concatenate([[[0, 0, 0]], np.cumsum(steps, axis=0)])
        places[:, :2] += np.array([i, j]) - before[:, :2].sum(axis=0)
        todo = [(0, len(steps))]
        while todo:
            low, high = todo.pop()
            stretch = best_stretch(steps[low:high, 2] == 1, least_words, least_equal)
            if not stretch:
                continue
            start, end = low + stretch[0], low + stretch[1]
            (p, q, n), (r, s, o) = places[start].tolist(), places[end].tolist()
            if r - p >= least_words:
                out.append((p, r, q, s, (o - n) / max(r - p, s - q)))
            todo += [(low, start), (end, high)]
    # The widest passage stands for those inside it.
    kept: list[tuple[int, int, int, int, float]] = []
    for passage in sorted(out, key=lambda p: (p[0], -p[1], p[2])):
        if not kept or passage[1] > kept[-1][1]:
            kept.append(passage)
    return kept


def _with_spans(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the places of their passages in ``spans``, null if there are none."""
    return docs.join(passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "doc_id", "left")


def _inside(spans: list[dict[str, int]] | None, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of the windows of ``size`` words at ``starts`` lie in one of the spans."""
    inside = np.zeros(len(starts), bool)
    for span in spans or []:
        inside |= (span["start"] <= starts) & (starts + size <= span["end"])
    return inside


def _shared(places: DataFrame, name: str, **more: Column) -> DataFrame:
    """The places whose seed is open in a document after the first that has it, with that ``first`` document.

    ``more`` are further columns over the places of each seed.
    """
    by_seed = Window.partitionBy("seed")
    places = places.withColumns({"first": F.min("doc_id").over(by_seed), "last": F.max(F.when(F.col("open"), F.col("doc_id"))).over(by_seed)} | more)
    return stored(places.where("first < last").drop("last"), name)


def whole_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one has: doc_id, ``hash`` of the text, source_id (the first to have it)."""
    hashes = docs.select("doc_id", F.sha2("text", 256).alias("hash"))
    first = hashes.groupBy("hash").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("source_id < last")
    return hashes.join(first.drop("last"), "hash").where("doc_id > source_id").select("doc_id", "hash", "source_id")


def repeated_passages(docs: DataFrame, least_words: int = 50, least_equal: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with an earlier one.

    ``docs`` has doc_id and text. A row for each passage: doc_id, start and end (in words, from 0, end
    excluded), source_id (a document with a smaller id), source_start, source_end, and ``equal``, the
    share of words that are the same, at least ``least_equal``. Copies of a whole text are passages
    too. Null and short texts share nothing, nor do rows without a doc_id; repeats within a document do
    not count.

    A copy of a whole text gets one passage, from the first document that has the text, and is then left out:
    whatever else it shares, that document shares too.

    Every window of ``least_words`` words that an earlier document has word for word is in a passage. It holds a
    seed of two thirds of its words, by which documents meet the first that has it. Where that one lacks the words
    around the seed, the hashes of whole windows name the first document that has them.

    Passages with a change every few words are found by pairs of short seeds: each seed that documents share is
    paired with up to four of those after it, the next, those with the least and the largest hash, and the next
    that is `WIDE_SPREAD` words away. Changed words are in few other documents, so copies mostly agree in these
    pairs. Documents meet the first that has a pair and, where that finds nothing, the last one before them. Such
    a passage may be missed if other documents have all of its pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    copies = stored(whole_copies(docs), "whole-copies")
    same = (docs["doc_id"] == copies["doc_id"]) & (F.sha2("text", 256) == copies["hash"])
    n_words = F.regexp_count("text", F.lit(WORD)).cast("long")
    whole = docs.join(copies, same).select(docs["doc_id"], F.lit(0).cast("long").alias("start"), n_words.alias("end"), "source_id")
    whole = whole.select("*", F.col("start").alias("source_start"), F.col("end").alias("source_end"), F.lit(1.0).alias("equal"))
    whole = stored(whole.where(F.col("end") >= least_words), "copied-texts")
    docs = stored(docs.join(copies, same, "left_anti"), "different-texts")
    discard(copies)
    run = least_words * 2 // 3

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, text, at = seeds(part["text"], run, least_words - run + 1)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), part["doc_id"].take(pa.array(text)), pa.array(at, pa.int32())], ["seed", "doc_id", "at"])

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = word_hashes(part["text"])
                for n, (doc, places, spans) in enumerate(zip(part["doc_id"].to_pylist(), part["places"].to_pylist(), part["spans"].to_pylist())):
                    text = Text(words[bounds[n] : bounds[n + 1]])
                    starts = np.unique(np.add.outer(places, np.arange(run - least_words, 1)))
                    starts = starts[(starts >= 0) & (starts + least_words <= len(text.words))]
                    found = span_hashes(text.words, starts, starts + least_words).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(starts), doc)), pa.array(~_inside(spans, starts, least_words))], ["seed", "doc_id", "open"])

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, text, at = seeds(part["text"])
                still_open, bounds = np.ones(len(found), bool), np.searchsorted(text, np.arange(part.num_rows + 1))
                for n, spans in enumerate(part["spans"].to_pylist()):
                    if spans:
                        still_open[bounds[n] : bounds[n + 1]] = ~_inside(spans, at[bounds[n] : bounds[n + 1]], 1)
                columns = [pa.array(found.view(np.int64)), part["doc_id"].take(pa.array(text)), pa.array(at, pa.int32()), pa.array(still_open)]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "doc_id", "at", "open"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "equal"]
        for batch in batches:
            for part in slices(batch, "text", "source_text"):
                # Many documents meet the same source, which may be long: its words are hashed once.
                different = part["source_text"].dictionary_encode()
                source, ids = different.indices.to_numpy(), part["source_id"].to_pylist()
                (a, a_bounds), (b, b_bounds) = word_hashes(part["text"]), word_hashes(different.dictionary)
                sources = [Text(b[i:j]) for i, j in zip(b_bounds, b_bounds[1:])]
                rows = []
                for n, doc in enumerate(part["doc_id"].to_pylist()):
                    found = common_passages(Text(a[a_bounds[n] : a_bounds[n + 1]]), sources[source[n]], least_words, least_equal)
                    rows += [(doc, start, end, ids[n], *rest) for start, end, *rest in found]
                columns = zip(*rows) if rows else [[]] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if n == "equal" else pa.int64()) for n, c in zip(names, columns)], names)

    source = docs.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source_text"))
    compared: list[DataFrame] = []

    def meet(pairs: DataFrame) -> DataFrame:
        """Passages of the pairs of documents that have not been compared before."""
        pairs = pairs.distinct()
        for earlier in compared:
            pairs = pairs.join(earlier, ["doc_id", "source_id"], "left_anti")
        compared.append(stored(pairs, "passage-pairs"))
        met = source.join(compared[-1].select("source_id").distinct(), "source_id", "left_semi")
        new = compared[-1].join(docs, "doc_id").join(met, "source_id").select("doc_id", "source_id", "text", "source_text")
        new = new.mapInArrow(compare, "doc_id long, start long, end long, source_id long, source_start long, source_end long, equal double")
        return stored(new, "found-passages")

    def with_first(members: DataFrame) -> DataFrame:
        return members.where("open and doc_id > first").select("doc_id", F.col("first").alias("source_id"))

    # Long runs of equal words: few seeds find them, and short common lines have none.
    runs = _shared(docs.mapInArrow(find_runs, "seed long, doc_id long, at int").withColumn("open", F.lit(True)), "shared-runs")
    found = meet(with_first(runs))
    # The first document with a run may lack the words around it. Then whole windows name the first that has them.
    around = F.exists("spans", lambda s: (s.start <= F.greatest(F.col("at") + run - least_words, F.lit(0))) & (F.col("at") + least_words <= s.end))
    left = _with_spans(runs.where("doc_id > first"), found).where(~F.coalesce(around, F.lit(False))).select("seed").distinct()
    places = runs.join(left, "seed", "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    whole_windows = _shared(_with_spans(docs.join(places, "doc_id"), found).mapInArrow(find_windows, "seed long, doc_id long, open boolean"), "shared-windows")
    discard(runs)
    found = found.union(meet(with_first(whole_windows)))
    discard(whole_windows)

    # What is left are passages with a change every few words.
    places = _shared(_with_spans(docs, found).mapInArrow(find_seeds, "seed long, doc_id long, at int, open boolean"), "shared-places")
    by_place = Window.partitionBy("doc_id").orderBy("at")
    onward, further = by_place.rangeBetween(LEAST_SPREAD, least_words), by_place.rangeBetween(WIDE_SPREAD, least_words)
    pairs = places.withColumn("partners", F.array(*[f("seed").over(onward) for f in (F.first, F.min, F.max)], F.first("seed").over(further)))
    pairs = pairs.select("seed", "doc_id", "at", "open", F.explode(F.array_distinct("partners")).alias("partner")).where("partner is not null")
    before = F.max("doc_id").over(Window.partitionBy("seed").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1))
    pairs = _shared(pairs.select(F.xxhash64("seed", "partner").alias("seed"), "doc_id", "at", "open"), "seed-pairs", before=before)
    discard(places)
    new = meet(with_first(pairs))
    inside = F.exists("spans", lambda s: (s.start <= F.col("at")) & (F.col("at") < s.end))
    again = _with_spans(pairs.where("open and before > first"), new).where(~F.coalesce(inside, F.lit(False)))
    found = found.union(new).union(meet(again.select("doc_id", F.col("before").alias("source_id"))))
    discard(pairs, docs, *compared)
    return whole.union(found)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given passages (doc_id, start, end); texts left without a word are dropped.

    The white space before a passage goes with it. Rows without a passage stay as they are. Other
    columns are kept, though ``n_chars``, if there is one, follows the text.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts_"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch["text"].to_pylist(), batch["cuts_"].to_pylist()):
                if cuts and text:
                    data, bounds = text_bytes(pa.array([text]))
                    _, ends, _ = word_spans(data, bounds)
                    gone = np.zeros(len(data) + 1, np.int32)
                    for c in cuts:
                        gone[ends[c["start"] - 1] if c["start"] else 0] += 1
                        gone[ends[min(c["end"], len(ends)) - 1]] -= 1
                    text = data[np.cumsum(gone)[:-1] == 0].tobytes().decode()
                    text = text if text.strip(" \t\n\v\f\r") else None
                    texts.append((text, text is not None))
                else:
                    texts.append((text, True))
            out = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array([t for t, _ in texts], batch["text"].type))
            yield out.drop_columns(["cuts_"]).filter(pa.array([kept for _, kept in texts], pa.bool_()))

    out = docs.join(spans, "doc_id", "left").select(*docs.columns, "cuts_").mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def find_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
