import math

from pyspark.sql import functions as F

from reviewprep.operators.group import group_mode, impute_group_mode
from reviewprep.operators.missing import (
    drop_missing,
    empty_to_null,
    impute_constant,
    impute_mean,
    impute_mode,
)


def test_empty_to_null_only_touches_empty_strings(spark):
    df = spark.createDataFrame([(1, ""), (2, " "), (3, None), (4, "a")], "k int, s string")
    got = [r.s for r in empty_to_null(df).orderBy("k").collect()]
    assert got == [None, " ", None, "a"]


def test_impute_constant(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "a"), (4, "  ")], "k int, s string")
    got = [r.s for r in impute_constant(df, ["s"], "z").orderBy("k").collect()]
    assert got == ["z", "z", "a", "  "]


def test_drop_missing_counts_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "k int, x double")
    assert [r.k for r in drop_missing(df, ["x"]).collect()] == [1]


def test_drop_missing_where_limits_the_drop(spark):
    df = spark.createDataFrame(
        [("train", None), ("test", None), (None, None), ("train", "a")], "split string, x string"
    )
    kept = drop_missing(df, ["x"], where=F.col("split") == "train").collect()
    assert sorted((r.split or "", r.x or "") for r in kept) == [("", ""), ("test", ""), ("train", "a")]


def test_impute_mode_ignores_null_and_breaks_ties_low(spark):
    rows = [("a", v) for v in (2, 2, 1, 1, None, None, None)] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = impute_mode(df, ["v"], by=["g"]).collect()
    assert sorted((r.g, r.v) for r in got if r.g == "a") == [("a", 1)] * 5 + [("a", 2)] * 2
    assert [r.v for r in got if r.g == "b"] == [None]


def test_impute_mode_empty_string_is_a_value(spark):
    df = spark.createDataFrame([("", ), ("", ), ("Y",), (None,)], "f string")
    assert sorted(r.f for r in impute_mode(df, ["f"]).collect()) == ["", "", "", "Y"]


def test_impute_mean_leaves_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, float("nan")), (4, None)], "k int, x double")
    got = [r.x for r in impute_mean(df, ["x"]).orderBy("k").collect()]
    assert got[:2] == [1.0, 3.0] and math.isnan(got[2]) and got[3] == 2.0


def test_group_mode_and_fill(spark):
    rows = [(1, "a", 7), (2, "a", 7), (3, "a", 9), (4, "a", None), (5, "b", None), (6, None, None)]
    df = spark.createDataFrame(rows, "_c0 int, k string, v int")
    modes = {r.k: (r.v, r.n_reviews) for r in group_mode(df, "k", "v").collect()}
    assert modes == {"a": (7, 2)}
    filled = {r._c0: r.v for r in impute_group_mode(df, "k", "v", fallback=-1).collect()}
    assert filled == {1: 7, 2: 7, 3: 9, 4: 7, 5: -1, 6: -1}


def test_group_mode_tie_goes_to_smallest_string(spark):
    df = spark.createDataFrame([("p", "b"), ("p", "a"), ("p", "b"), ("p", "a")], "k string, v string")
    assert group_mode(df, "k", "v").collect()[0].v == "a"


def test_salted_join_matches_plain_join(spark):
    from reviewprep.operators.skew import salted_join

    # Made-up rows: one key holds most rows, others are rare, some keys are NULL or unmatched.
    left = spark.createDataFrame(
        [(i, "hot" if i % 4 else f"k{i % 7}") for i in range(400)] + [(1000, None), (1001, "zz")],
        "id int, k string",
    )
    right = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "rk string, v int")
    for how in ("left", "inner"):
        got = salted_join(left, right, "k", "rk", how, salts=5)
        want = left.join(right, left["k"] == right["rk"], how)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
