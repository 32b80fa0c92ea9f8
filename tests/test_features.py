import pytest

from reviewprep.operators.features import encode_yes_no, length_ratio
from reviewprep.operators.lookup import lookup_join
from reviewprep.operators.profile import missing_counts, missing_report


def test_lookup_join_keeps_known_keys_only(spark):
    facts = spark.createDataFrame([(1, 0), (2, 1), (3, 9), (4, None)], "_c0 int, marketplace_id int")
    lookup = spark.createDataFrame([(0, None), (1, "UK"), (2, "FR")], "id bigint, marketplace string")
    got = sorted((r._c0, r.marketplace) for r in lookup_join(facts, lookup, "marketplace_id").collect())
    assert got == [(1, None), (2, "UK")]
    left = lookup_join(facts, lookup, "marketplace_id", how="left").collect()
    assert len(left) == 4 and "id" not in left[0].asDict()


def test_fact_column_named_like_the_lookup_key(spark):
    facts = spark.createDataFrame([(5, 1)], "id int, marketplace_id int")
    lookup = spark.createDataFrame([(1, "UK")], "id bigint, marketplace string")
    row = lookup_join(facts, lookup, "marketplace_id").collect()[0]
    assert (row.id, row.marketplace) == (5, "UK")


def test_length_ratio_interpolates_and_caps(spark):
    texts = ["", "x" * 10, "x" * 20, "x" * 30, "x" * 100, None]
    df = spark.createDataFrame([("s", i, t) for i, t in enumerate(texts)], "split string, k int, t string")
    got = [r.t_length for r in length_ratio(df, ["t"]).orderBy("k").collect()]
    p = 30 + 0.8 * 70  # position 0.95 * 4 = 3.8 between 30 and 100
    assert got[0] == 0.0 and got[4] == 1.0 and got[5] is None
    assert got[1:4] == pytest.approx([10 / p, 20 / p, 30 / p])


def test_length_ratio_all_empty_is_null(spark):
    df = spark.createDataFrame([("s", ""), ("s", "")], "split string, t string")
    assert [r.t_length for r in length_ratio(df, ["t"]).collect()] == [None, None]


def test_encode_flags(spark):
    df = spark.createDataFrame([("Y", "N"), ("y", None), ("", "Y")], "vine string, verified_purchase string")
    got = [(r.vine, r.verified_purchase) for r in encode_yes_no(df, ["vine", "verified_purchase"]).collect()]
    assert sorted(got) == [(0, 0), (0, 1), (1, 0)]


def test_missing_counts_by_family(spark):
    df = spark.createDataFrame(
        [(1.0, 1, ""), (float("nan"), 2, None), (None, None, "a")], "d double, b bigint, s string"
    )
    num = missing_counts(df, "numeric").collect()[0]
    cat = missing_counts(df, "categorical").collect()[0]
    assert (num.n_d, num.n_b, cat.n_s) == (2, 1, 1)
    report = {(r.family, r.column_name): (r.n_missing, r.n_rows) for r in missing_report(df, by=[]).collect()}
    assert report == {("numeric", "d"): (2, 3), ("numeric", "b"): (1, 3), ("categorical", "s"): (1, 3)}


def test_ratio_to_zero_is_null(spark):
    from pyspark.sql import functions as F

    from reviewprep.operators.features import ratio

    assert spark.range(1).select(ratio(F.lit(3), F.lit(0.0))).first()[0] is None
