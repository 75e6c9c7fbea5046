"""Hand-computed expectations for the flagship reports, write modes and table scans."""

from __future__ import annotations

import datetime as dt

import pytest

from tripline.operators import reports
from tripline.sources.tables import scan_parquet_file, scan_parquet_glob, write_parquet
from tripline.trips import TRIP_SCHEMA

# Made-up trips: every other amount is a constant so swapped columns show up.
GOLDEN = [
    ("HV1", dt.datetime(2023, 12, 31, 23, 59, 59), 10, 2.0, 600, 10.0, None),
    ("HV1", dt.datetime(2024, 1, 1, 0, 0, 0), 10, 4.0, 1200, 20.0, 2.5),
    (None, dt.datetime(2024, 1, 1, 12, 0, 0), 20, 1.0, 300, 5.0, 0.0),
    ("HV2", dt.datetime(2024, 1, 1, 23, 59, 59), 20, None, 900, -5.0, -1.0),
    ("HV2", dt.datetime(2024, 2, 29, 8, 0, 0), None, 8.0, 1800, 40.0, 2.5),
    ("HV1", None, 10, 3.0, None, 15.0, 0.0),
]


def golden_trips(spark):
    rows = []
    for lic, ts, pu, miles, secs, fare, fee in GOLDEN:
        row = dict.fromkeys(TRIP_SCHEMA.fieldNames())
        row.update(
            hvfhs_license_num=lic, pickup_datetime=ts, PULocationID=pu, trip_miles=miles, trip_time=secs,
            base_passenger_fare=fare, airport_fee=fee, tolls=1.0, bcf=2.0, sales_tax=3.0, tips=4.0, driver_pay=5.0,
        )
        rows.append(tuple(row[c] for c in TRIP_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_daily_totals_golden(spark):
    got = [tuple(r) for r in reports.daily_totals(golden_trips(spark)).collect()]
    assert got == [
        (None, None, None, 1, 3.0, None, 15.0, 1.0, 2.0, 3.0, 0.0, 4.0, 5.0, 0),
        (2023, 12, 31, 1, 2.0, 600, 10.0, 1.0, 2.0, 3.0, None, 4.0, 5.0, 0),
        (2024, 1, 1, 2, 5.0, 2400, 20.0, 3.0, 6.0, 9.0, 1.5, 12.0, 15.0, 1),
        (2024, 2, 29, 1, 8.0, 1800, 40.0, 1.0, 2.0, 3.0, 2.5, 4.0, 5.0, 1),
    ]


def test_location_stats_golden(spark):
    got = sorted((tuple(r) for r in reports.location_stats(golden_trips(spark)).collect()), key=repr)
    assert got == sorted([(None, 0, 1800.0, 8.0), (10, 3, 900.0, 3.0), (20, 2, 600.0, 1.0)], key=repr)


def test_empty_input_gives_no_rows_and_full_schema(spark):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    daily = reports.daily_totals(empty)
    assert daily.count() == 0 and len(daily.columns) == 14
    assert daily.schema["trip_count"].dataType.simpleString() == "bigint"
    assert daily.schema["year"].dataType.simpleString() == "int"
    assert reports.location_stats(empty).columns == ["PULocationID", "trip_count", "avg_trip_time", "avg_trip_miles"]


def test_write_modes_and_scans(spark, tmp_path):
    df = reports.daily_totals(golden_trips(spark))
    target = str(tmp_path / "daily")
    write_parquet(df, target)
    with pytest.raises(Exception, match="already exists"):
        write_parquet(df, target)
    write_parquet(df, target, mode="overwrite")
    assert scan_parquet_file(spark, target).count() == 4
    with pytest.raises(ValueError):
        write_parquet(df, target, mode="sometimes")
    # Older layout: one dataset folder per staged file, read back as one table.
    for name in ("a.parquet", "b.parquet"):
        write_parquet(golden_trips(spark), str(tmp_path / "staging" / name))
    assert scan_parquet_glob(spark, str(tmp_path / "staging" / "*.parquet")).count() == 12
    assert scan_parquet_glob(spark, str(tmp_path / "staging"), recursive=True).count() == 12
