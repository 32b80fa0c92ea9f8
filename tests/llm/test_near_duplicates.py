"""Classes of near-duplicates against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reviewprep.llm import near_duplicates


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up versions of one text, each with changes of its own, many of them just too different."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=7))
    core = [word() for _ in range(150)]
    texts = []
    for i in range(90):
        cut = pick.randrange(0, 12)
        changed = core[cut:] if i % 3 else core[:]
        for _ in range(i % 9):
            changed[pick.randrange(len(changed))] = word()
        texts.append(" ".join(changed + [word() for _ in range(i % 5 * 6)]))
    return spark.createDataFrame(list(enumerate(texts)), "node long, text string")


def _similar_pairs(docs, weights):
    texts = [t for _, t in sorted(docs.collect())]
    left, right = np.triu_indices(len(texts), 1)
    found = near_duplicates.similarity(pa.array([texts[i] for i in left]), pa.array([texts[i] for i in right]), weights) >= 0.8
    return set(zip(left[found].tolist(), right[found].tolist()))


def test_similar_texts_meet_in_a_bucket_that_one_owns(versions):
    weights = near_duplicates.common_words(versions)
    members = near_duplicates.rare_shingle_buckets(versions, weights, 0.8).collect()
    buckets = {}
    for r in members:
        buckets.setdefault(r.bucket, []).append((r.node, r.own))
    met = {(min(a, b), max(a, b)) for held in buckets.values() for a, own in held if own for b, _ in held if a != b}
    similar = _similar_pairs(versions, weights)
    assert 0 < len(similar) < 90 * 89 / 2 and similar <= met


def test_classes_equal_those_of_all_pairs(versions):
    root = list(range(90))

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in _similar_pairs(versions, near_duplicates.common_words(versions)):
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = near_duplicates.near_duplicates(versions.withColumnRenamed("node", "doc_id")).collect()
    assert {r.doc_id: r.class_id for r in got} == {node: find(node) for node in range(90)}
