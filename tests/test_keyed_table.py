import datetime as dt
import os

import pytest

from reviewprep.jobs.merge import merge_days
from reviewprep.sources.keyed_table import BatchLog, KeyedTable

T0 = dt.datetime(2020, 1, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "review_id string, ingested_at timestamp, _c0 long, body string")


def _table(spark, path):
    return KeyedTable(spark, path, "review_id", ("ingested_at", "_c0"), buckets=4)


def _bodies(table):
    return {r.review_id: r.body for r in table.read().collect()}


def test_merge_keeps_latest_and_replays_change_nothing(spark, tmp_dir):
    table = _table(spark, tmp_dir)
    with pytest.raises(ValueError, match="nothing merged"):
        table.read()
    b0 = _rows(spark, [("r1", T0, 1, "old"), ("r2", T0, 2, "x"), (None, T0, 3, "no id")])
    b1 = _rows(spark, [("r1", T0 + dt.timedelta(days=1), 4, "new"), ("r2", T0, 1, "lower _c0")])
    for batch in (b0, b1, b1, b0, b0.limit(0)):
        table.merge(batch)
    assert _bodies(table) == {"r1": "new", "r2": "x"}
    table.merge(_rows(spark, [(f"k{i}", T0, i, "y") for i in range(20)]))
    assert _bodies(_table(spark, tmp_dir)) == {"r1": "new", "r2": "x"} | {f"k{i}": "y" for i in range(20)}


def test_a_merge_that_stopped_halfway_is_finished_at_the_next_start(spark, tmp_dir, monkeypatch):
    table = _table(spark, tmp_dir)
    table.merge(_rows(spark, [("r1", T0, 1, "old"), ("r2", T0, 2, "x")]))
    with monkeypatch.context() as stop:
        stop.setattr(KeyedTable, "_replace_buckets", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(_rows(spark, [("r1", T0, 5, "new")]))
    assert _bodies(table)["r1"] == "old"
    assert _bodies(_table(spark, tmp_dir)) == {"r1": "new", "r2": "x"}


def test_merged_rows_are_stored_by_bucket_and_need_no_second_shuffle(spark, tmp_dir):
    table = _table(spark, tmp_dir)
    table.merge(_rows(spark, [(f"k{i}", T0, i, "y") for i in range(20)]))
    folders = {name for name in os.listdir(f"{tmp_dir}/merging") if not name.startswith((".", "_"))}
    assert folders == {f"bucket={n}" for n in range(4)}


def test_days_are_merged_in_order_and_again_when_they_grow(spark, tmp_dir, monkeypatch):
    at = lambda day, hour=0: T0 + dt.timedelta(days=day, hours=hour)
    rows = [("r1", at(1), 1, "a", 1), ("r1", at(1, 1), 2, "b", 1), ("r2", at(2), 3, "c", 2)]
    frame = lambda rows: spark.createDataFrame(rows, "review_id string, ingested_at timestamp, _c0 long, body string, day long")
    assert merge_days(_table(spark, tmp_dir), frame(rows), "day") == [1, 2]
    assert merge_days(_table(spark, tmp_dir), frame(rows), "day") == []
    rows += [("r3", at(1, 2), 9, "late", 1), ("r1", at(3), 10, "d", 3), ("r2", at(4), 11, "e", 4)]
    merge = KeyedTable.merge

    def stop_at_day_4(self, batch):
        if batch.where("_c0 = 11").count():
            raise KeyboardInterrupt
        merge(self, batch)

    with monkeypatch.context() as stop:
        stop.setattr(KeyedTable, "merge", stop_at_day_4)
        with pytest.raises(KeyboardInterrupt):
            merge_days(_table(spark, tmp_dir), frame(rows), "day")
    assert _bodies(_table(spark, tmp_dir)) == {"r1": "d", "r2": "c", "r3": "late"}
    assert merge_days(_table(spark, tmp_dir), frame(rows), "day") == [4]
    assert _bodies(_table(spark, tmp_dir)) == {"r1": "d", "r2": "e", "r3": "late"}


def test_uncommitted_batches_are_invisible(spark, tmp_dir):
    log = BatchLog(spark, tmp_dir)
    assert log.read_batches() is None
    log.write(spark.createDataFrame([(1,)], "x int"), 5)
    spark.range(3).write.parquet(f"{tmp_dir}/segments/segment=6")
    assert log.committed() == [5]
    assert [r.x for r in log.read_batches().collect()] == [1]
