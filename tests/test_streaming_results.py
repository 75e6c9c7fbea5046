"""Merging micro-batches into a result table: updates, replays and stops."""

from __future__ import annotations

import pytest

from tripline.streaming import incremental


def _merge(spark, target, rows):
    incremental.upsert_buckets(spark.createDataFrame(rows, "zone long, trips long"), target, ["zone"], buckets=2)


def _rows(spark, target):
    return sorted(map(tuple, incremental.read_result(spark, target).select("zone", "trips").collect()), key=repr)


def test_updates_replace_rows_and_replays_change_nothing(spark, tmp_path):
    target = str(tmp_path / "result")
    _merge(spark, target, [(1, 10), (2, 20), (None, 5)])
    _merge(spark, target, [(2, 21), (None, 6), (3, 30)])
    expected = sorted([(1, 10), (2, 21), (None, 6), (3, 30)], key=repr)
    assert _rows(spark, target) == expected
    _merge(spark, target, [(2, 21), (None, 6), (3, 30)])
    assert _rows(spark, target) == expected


def test_stop_before_the_switch_keeps_the_older_rows(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "result")
    _merge(spark, target, [(1, 10), (2, 20), (3, 30)])

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_switch_to", stopped)
        with pytest.raises(KeyboardInterrupt):
            _merge(spark, target, [(1, 11), (2, 22)])
    assert _rows(spark, target) == [(1, 10), (2, 20), (3, 30)]
    _merge(spark, target, [(1, 11), (2, 22)])
    assert _rows(spark, target) == [(1, 11), (2, 22), (3, 30)]
