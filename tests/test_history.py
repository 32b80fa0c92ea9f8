import datetime as dt

from pyspark.sql import functions as F

from reviewprep.operators.dedupe import latest_versions
from reviewprep.operators.group import impute_group_modes
from reviewprep.operators.history import as_of, version_history

T0 = dt.datetime(2020, 1, 1)


def test_the_table_as_of_any_moment_holds_the_latest_versions_until_then(spark):
    hours = [("a", 1, 0), ("a", 2, 5), ("a", 3, 5), ("b", 4, 3), ("b", 4, 3), (None, 5, 1)]
    rows = spark.createDataFrame([(k, c, T0 + dt.timedelta(hours=h)) for k, c, h in hours], "review_id string, _c0 long, ingested_at timestamp")
    history = version_history(rows).persist()
    assert history.count() == 4
    for hour in range(-1, 7):
        moment = F.lit(T0 + dt.timedelta(hours=hour))
        want = latest_versions(rows.where(F.col("ingested_at") <= moment)).select("review_id", "_c0")
        got = as_of(history, moment).select("review_id", "_c0")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), hour


def test_gaps_take_the_usual_value_of_their_key(spark):
    rows = [("p", 10, "b", 1), ("p", 9, "a", 1), ("p", None, None, 2), ("q", None, None, 3), (None, None, "a", 4), (None, 7, "a", 5)]
    df = spark.createDataFrame(rows, "key string, n int, s string, row int")
    got = impute_group_modes(df, "key", {"n": F.col("n"), "s": F.when(F.col("s") != "a", F.col("s"))})
    want = [("p", 9, "b", 2), ("q", None, None, 3), (None, None, "a", 4)]
    assert sorted(map(str, (tuple(r) for r in got.where("row in (2, 3, 4)").collect()))) == sorted(map(str, want))
    assert got.dtypes == df.dtypes and got.count() == 6
