"""Late rows of the daily-count stream over made-up deliveries."""

import datetime as dt
import random

import pytest

from reviewprep.sources.tables import REVIEW_SCHEMA
from reviewprep.streaming import jobs as streams

T0 = dt.datetime(2020, 1, 1)


def _deliver(spark, landing, rows):
    rows = [(c0, "train-001.csv", T0 + dt.timedelta(hours=hour), date) for c0, hour, date in rows]
    df = spark.createDataFrame(rows, "_c0 long, source_file string, ingested_at timestamp, review_date string")
    have = dict(df.dtypes)
    full = [f"{f.name} AS {f.name}" if f.name in have else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in REVIEW_SCHEMA]
    df.selectExpr(*full).write.mode("append").parquet(landing)


def test_lateness_holds_across_batches_and_restarts(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    deliveries = [
        [(1, 0, "2019-12-01")],
        [(2, 1, None)],  # a batch without any review date
        [(3, 2, "2019-06-01"), (4, 2, "2019-12-20")],
        [(5, 2, "2019-11-15"), (6, 3, "2019-11-15")],  # only the second lands after row 4
    ]
    for rows in deliveries:
        _deliver(spark, landing, rows)
        query = streams.start_daily_counts(spark, landing, f"{tmp_dir}/state", f"{tmp_dir}/checkpoint")
        query.processAllAvailable()
        query.stop()
    assert {r._c0 for r in streams.read_late_rows(spark, f"{tmp_dir}/state").collect()} == {3, 6}
    counts = {str(r.review_day): r.n_rows for r in streams.read_daily_counts(spark, f"{tmp_dir}/state").collect()}
    assert counts == {"2019-12-01": 1, "2019-12-20": 1, "2019-11-15": 1}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_gives_the_same_counts(spark, tmp_dir, seed):
    pick = random.Random(seed)
    day = lambda: str((T0 + dt.timedelta(days=pick.randint(0, 120))).date())
    rows = [(i, pick.randint(0, 30), day()) for i in range(60)]
    rows += rows[:3]  # delivered twice
    late = {i for i, hour, date in rows if any(h < hour and dt.date.fromisoformat(d) > dt.date.fromisoformat(date) + dt.timedelta(days=30) for _, h, d in rows)}
    assert 5 < len(late) < 55
    pick.shuffle(rows)
    for part in (rows[:25], rows[25:26], rows[26:50], rows[50:]):
        _deliver(spark, f"{tmp_dir}/landing", part)
        query = streams.start_daily_counts(spark, f"{tmp_dir}/landing", f"{tmp_dir}/state", f"{tmp_dir}/checkpoint")
        query.processAllAvailable()
        query.stop()
    set_aside = [r._c0 for r in streams.read_late_rows(spark, f"{tmp_dir}/state").collect()]
    assert sorted(set_aside) == sorted(i for i, _, _ in rows if i in late)
    want = {}
    for i, _, date in rows:
        if i not in late:
            want[date] = want.get(date, 0) + 1
    assert {str(r.review_day): r.n_rows for r in streams.read_daily_counts(spark, f"{tmp_dir}/state").collect()} == want
