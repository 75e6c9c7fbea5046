"""Column helpers and casts on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tripline.functions.columns import (
    file_month_bounds,
    file_name,
    landing_path,
    monthly_file_month,
    rebase_path,
    strip_unicode_space,
    wait_seconds,
)
from tripline.operators.conform import conform_schema
from tripline.trips import TRIP_SCHEMA


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_paths(spark):
    rows = [("file:///data/landing/crawl-000-001/fhvhv_tripdata_2021-01.parquet",), ("file:///elsewhere/x.parquet",), ("plain",)]
    assert _one(spark, file_name("p"), rows, "p string") == ["fhvhv_tripdata_2021-01.parquet", "x.parquet", "plain"]
    rebased = _one(spark, rebase_path("p", "file:///data/landing", "file:///data/staging"), rows, "p string")
    assert rebased == ["file:///data/staging/crawl-000-001/fhvhv_tripdata_2021-01.parquet", None, None]
    links = [("https://h/a/fhvhv_tripdata_2021-01.parquet?x=1",)]
    assert _one(spark, landing_path("/land/next/", "p"), links, "p string") == ["/land/next/fhvhv_tripdata_2021-01.parquet?x=1"]


def test_months_and_names(spark):
    rows = [("fhvhv_tripdata_2024-12.parquet",), ("FHVHV_tripdata_2024-12.parquet",), ("notes-3.txt",)]
    assert _one(spark, monthly_file_month("p"), rows, "p string") == ["2024-12", None, None]
    start, end = file_month_bounds("p")
    got = spark.createDataFrame(rows[:1], "p string").select(start, end).first()
    assert tuple(got) == (dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1))


def test_strip_and_wait(spark):
    # Made-up values with tab, newline, no-break and ideographic spaces around them.
    rows = [("\t a b \n",), (" x　",), ("",), (None,)]
    assert _one(spark, strip_unicode_space("s"), rows, "s string") == ["a b", "x", "", None]
    t0 = dt.datetime(2024, 3, 10, 1, 59, 59, 500000)
    rows = [(t0, t0 + dt.timedelta(seconds=90, microseconds=250000)), (t0, None)]
    got = _one(spark, wait_seconds("b", "a"), rows, "a timestamp_ntz, b timestamp_ntz")
    assert math.isclose(got[0], 90.25) and got[1] is None


def test_casts(spark):
    df = spark.createDataFrame([(2, float("nan")), (None, 1e30), (3, 12.7)], "airport_fee int, PULocationID double")
    got = conform_schema(df, TRIP_SCHEMA).select("airport_fee", "PULocationID").collect()
    assert [tuple(r) for r in got] == [(2.0, None), (None, None), (3.0, 12)]
    assert isinstance(got[0].airport_fee, float)


def test_strict_cast_raises_on_bad_text(spark):
    import pytest

    df = spark.createDataFrame([("abc",)], "PULocationID string")
    with pytest.raises(Exception):
        conform_schema(df, TRIP_SCHEMA, strict=True).collect()
    assert conform_schema(df, TRIP_SCHEMA).select(F.col("PULocationID")).first()[0] is None
