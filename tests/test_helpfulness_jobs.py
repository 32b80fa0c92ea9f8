import math
import os
import random

import pytest
from pyspark.sql import functions as F

from reviewprep.functions.routing import split_of_file
from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import helpfulness as jobs
from reviewprep.ml import helpfulness
from reviewprep.operators.drift import distribution_distances
from reviewprep.operators.resplit import deal_groups, linked_groups
from reviewprep.sources.shards import read_csv_shards, route_input_files


def _brute_groups(rows):
    """The smallest row id linked to each row, by passing minima on until nothing changes."""
    smallest = {r[0]: r[0] for r in rows}
    while True:
        before = dict(smallest)
        for i in (1, 2):
            best = {}
            for r in rows:
                if r[i] is not None:
                    best[r[i]] = min(best.get(r[i], math.inf), smallest[r[0]])
            for r in rows:
                smallest[r[0]] = min(smallest[r[0]], best.get(r[i], math.inf))
        if smallest == before:
            return smallest


def test_rows_that_share_a_key_are_one_group(spark):
    rng = random.Random(5)
    pick = lambda letter, n: rng.choice([None, *[f"{letter}{i}" for i in range(n)]])
    rows = [(i, pick("p", 60), pick("r", 90)) for i in range(120)]
    rows += rows[:5] + [(500 + i, f"c{i}", f"d{i // 2}") for i in range(20)] + [(600 + i, f"c{i + 1}", f"e{i}") for i in range(0, 18, 3)]
    df = spark.createDataFrame(rows, "_c0 long, product_id string, review_id string")
    want = _brute_groups(rows)
    got = linked_groups(df, ["product_id", "review_id"]).collect()
    assert len(got) == len(rows) and {r._c0: r.group_id for r in got} == want


@pytest.mark.parametrize("seed", range(4))
def test_splits_miss_their_size_by_less_than_a_group(spark, seed):
    rng = random.Random(seed)
    sizes = [(i, rng.choice([1, 1, 2, 5, 40])) for i in range(80)] + [(99, 120)]
    total = sum(n for _, n in sizes)
    targets = {"train": total - total // 5 - seed, "test": total // 5, "validation": seed}
    df = spark.createDataFrame(sizes, "group_id long, n long")
    dealt = deal_groups(df, targets).collect()
    assert sorted((r.group_id, r.n) for r in dealt) == sizes
    assert sorted(dealt) == sorted(deal_groups(df.orderBy(F.rand(seed)), targets).collect())
    for split, target in targets.items():
        assert abs(sum(r.n for r in dealt if r.split == split) - target) <= 40
    assert deal_groups(df.limit(0), targets).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_splits_share_no_product_and_read_back_as_shards(spark, data_root, tmp_dir, folder):
    routed = inputs.routed(spark, os.path.join(data_root, folder))
    dealt = jobs.resplit(routed, f"{tmp_dir}/shards")
    assert dealt.select("_c0", F.col("former_split").alias("split")).exceptAll(routed.select("_c0", "split")).isEmpty()
    assert dealt.count() == routed.count()
    files = route_input_files(spark, f"{tmp_dir}/shards")
    shards = read_csv_shards(spark, [p for paths in files.shards.values() for p in paths], keep_empty=True)
    shards = shards.withColumn("split", split_of_file("source_file")).drop("source_file")
    raw = routed.drop("split")
    assert raw.exceptAll(shards.select(raw.columns)).isEmpty() and shards.count() == routed.count()
    assert shards.select("_c0", "split").exceptAll(dealt.select("_c0", "split")).isEmpty()
    for key in ("product_id", "review_id"):
        assert shards.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()


def test_distances_of_equal_disjoint_and_missing_values(spark):
    rows = [(None, f, v) for f in ("size", "kind") for v in (1.0, 2.0, 2.0, 4.0)] + [(None, "gone", None)]
    rows += [("same", f, v) for f in ("size", "kind") for v in (1.0, 2.0, 2.0, 4.0, None)]
    rows += [("far", f, 9.0) for f in ("size", "kind", "gone")] + [("between", f, 3.0) for f in ("size", "kind")] + [("none", "size", None)]
    df = spark.createDataFrame(rows, "month string, feature string, value double")
    got = {(r.month, r.feature): (r.n_rows, r.distance) for r in distribution_distances(df, "month", F.col("feature") == "size").collect()}
    assert got == {
        ("same", "size"): (4, 0.0), ("same", "kind"): (4, 0.0), ("far", "size"): (1, 1.0), ("far", "kind"): (1, 1.0),
        ("far", "gone"): (1, None), ("between", "size"): (1, 0.75), ("between", "kind"): (1, 1.0), ("none", "size"): (0, None),
    }


def test_backtest_learns_from_earlier_years_only(spark):
    # Made-up reviews: verified ones are helpful until 2017, the others afterwards.
    def review(i, year):
        verified = i % 2
        helpful = float(verified if year < 2018 else 1 - verified)
        return (year, i % 5 > 0, helpful, i % 3, i % 4, i % 7, verified, 0, float(i % 11), float(i % 13))

    names = "year int, is_new boolean, label double, marketplace_id int, product_category_id int, review_date_day_of_week int, "
    names += "verified_purchase int, vine int, review_headline_length double, review_body_length double"
    rows = [review(i, year) for year in (2015, 2016, 2017, 2018) for i in range(200)]
    found = helpfulness.backtest(spark.createDataFrame(rows, names))
    assert [r[:3] for r in found] == [(2016, 200, 160), (2017, 400, 160), (2018, 600, 160)]
    assert [r[3] for r in found] == [1.0, 1.0, 0.0]
    assert all(abs(r[5] - math.log(2)) < 1e-9 for r in found) and found[1][4] < found[0][4] < 0.5 * math.log(2)
    earlier = helpfulness.backtest(spark.createDataFrame([r for r in rows if r[0] < 2018], names))
    assert earlier == [pytest.approx(r) for r in found[:2]]
