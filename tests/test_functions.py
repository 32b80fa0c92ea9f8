import datetime as dt

from pyspark.sql import functions as F

from reviewprep.functions.dates import day_of_week, parse_review_date
from reviewprep.functions.flags import yes_no
from reviewprep.functions.routing import split_of_file


def _col(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, s {dtype}")
    return [r.o for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_dates(spark):
    values = ["2024-01-07", "2024-01-13", "x", None, "", "2016-02-30", "2016-13-01",
              "2016-05-04T00:00:00Z", "2016-05-04 12:00", "2016-05-04x", "05/04/2016",
              "2016-5-4", "2016-05-04\n"]
    got = _col(spark, parse_review_date, values)
    may4 = dt.date(2016, 5, 4)
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 13), None, None, None, None, None,
                   may4, may4, None, None, None, None]
    assert _col(spark, day_of_week, values[:4]) == [0, 6, None, None]


def test_yes_no(spark):
    assert _col(spark, yes_no, ["Y", "N", "y", "", None, " Y", "Yes", "TRUE", "N "]) == [
        1, 0, 0, 0, 0, 0, 0, 0, 0]


def test_routing(spark):
    names = ["train-1.csv", "test_x.csv", "latest.csv", "notes.txt", "TRAIN-legacy-000.csv",
             "validation-004.csv", "/data/in/train-004-07.csv", "contest.train.csv", "pretest-validation.csv"]
    assert _col(spark, split_of_file, names) == [
        "train", "test", "test", None, None, "validation", "train", "test", "test"]
