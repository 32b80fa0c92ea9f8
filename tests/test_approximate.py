"""Approximate jobs against exact values computed with plain aggregations."""

import os

import pytest
from pyspark.sql import functions as F

from reviewprep.functions.text import clean_text
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import features, reports, text
from reviewprep.plans.preprocess import route_splits
from reviewprep.sources.tables import read_reviews


@pytest.fixture(scope="module")
def path(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_estimates_within_ten_percent(spark, path):
    routed = inputs.routed(spark, path)
    exact = {
        r.split: (r.p, r.r)
        for r in routed.groupBy("split")
        .agg(F.count_distinct("product_id").alias("p"), F.count_distinct("review_id").alias("r"))
        .collect()
    }
    for r in reports.approx_distinct_products(spark, path).collect():
        p, rv = exact[r.split]
        assert abs(r.est_products - p) <= 0.1 * p and abs(r.est_reviews - rv) <= 0.1 * rv


def test_heavy_products(spark, path):
    routed = inputs.routed(spark, path).where(F.col("product_id").isNotNull())
    counts = routed.groupBy("split", "product_id").count().collect()
    totals = {}
    for r in counts:
        totals[r.split] = totals.get(r.split, 0) + r["count"]
    found = {(r.split, r.product_id): r.est_rows for r in reports.approx_top_products(spark, path).collect()}
    for r in counts:
        n, share = r["count"], r["count"] / totals[r.split]
        if share >= 0.01:
            assert abs(found[(r.split, r.product_id)] - n) <= 0.005 * totals[r.split]
        if share < 0.005:
            assert (r.split, r.product_id) not in found


def _sorted_lengths(spark, path, column):
    rows = (
        inputs.routed(spark, path)
        .select("split", F.length(clean_text(column)).alias("n"))
        .where("n IS NOT NULL")
        .collect()
    )
    out = {}
    for r in rows:
        out.setdefault(r.split, []).append(r.n)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, v, q, tol):
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    n = len(values)
    return v in values and lo <= (q + tol) * n and hi >= (q - tol) * n


def test_approx_quantiles_are_observed_and_near_rank(spark, path):
    lengths = {c: _sorted_lengths(spark, path, c) for c in ("product_title", "review_headline", "review_body")}
    for r in text.approx_length_quantiles(spark, path).collect():
        assert _rank_ok(lengths[r.column_name][r.split], r.value, r.q, 0.01)


def test_approx_ratio_uses_a_valid_percentile(spark, path):
    lengths = {c: _sorted_lengths(spark, path, c) for c in ("review_headline", "review_body")}
    rows = features.approx_length_ratio(spark, path).collect()
    raw = {
        (r.split, r._c0): (r.h, r.b)
        for r in route_splits(read_reviews(spark, path))
        .select("split", "_c0", F.length(clean_text("review_headline")).alias("h"),
                F.length(clean_text("review_body")).alias("b"))
        .collect()
    }
    for col, idx in (("review_headline", 0), ("review_body", 1)):
        ps = {}
        for r in rows:
            n = raw[(r.split, r._c0)][idx]
            ratio = getattr(r, f"{col}_length")
            if n is not None and ratio is not None and 0 < ratio < 1:
                ps.setdefault(r.split, set()).add(round(n / ratio))
        for split, candidates in ps.items():
            assert len(candidates) == 1
            assert _rank_ok(lengths[col][split], candidates.pop(), 0.95, 0.01)
