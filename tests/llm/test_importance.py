import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewprep.llm import importance

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def brute_force(docs, target, percent, max_words, buckets, least_words, seed):
    """The same draw, text by text, from the definitions."""
    count = lambda texts: Counter(h % buckets for t in texts for h in features(t, max_words)[1])
    s, t = count(text for _, text in docs), count(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        n_words, hashes = features(text, max_words)
        weight = sum(gain[h % buckets] for h in hashes) // max(len(hashes), 1)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, n_words, len(hashes), weight, score, None])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    for i, row in enumerate(able[: len(able) * percent // 100]):
        row[5] = i + 1
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("max_words", [1, 3])
def test_draw_equals_brute_force(spark, max_words):
    # Made-up texts: repeated lines, blank lines, accents, a very long word, and no text at all.
    pick = random.Random(3)
    words = ["the", "The", "über", "x1", "a", "日本語", "w" * 70, "it's", "end."]
    line = lambda: " ".join(pick.choices(words, k=pick.randint(0, 6)))
    common = [line() for _ in range(5)]
    text = lambda: "\n".join(pick.choice([line(), *common]) for _ in range(pick.randint(1, 9)))
    docs = [(i, text()) for i in range(150)] + [(150, None), (151, ""), (152, "\n \n"), (153, "a\r\nb")]
    target = [text() for _ in range(9)] + [None]
    frame = spark.createDataFrame([(i, t, "other") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30, max_words, 50, 8, 5)
    assert {tuple(r) for r in got.collect()} == brute_force(docs, target, 30, max_words, 50, 8, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs).count() == 0
    row = importance.resample(docs, docs.select(F.lit(None).cast("string").alias("text")), least_words=1, percent=100).first()
    assert (row.n_features, row["rank"]) == (2, 1)


def test_documents_like_the_target_are_drawn_first(spark):
    rows = [(i, " ".join([("cat" if i % 10 else "law"), "word"] * 15)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("law word " * 5000,)], "text string")
    got = importance.resample(docs, target).where("rank is not null").collect()
    assert len(got) == 40 and sum(r.doc_id % 10 == 0 for r in got) > 20
