"""The trip column contract and the measures the reports sum.

Monthly trip files drift over time: location ids change width, the airport fee
appears late and once changes spelling, and timestamp precision varies. The
contract below is the single schema every staged row is conformed to.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 trip columns in file order, with the Spark type each is staged as.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("hvfhs_license_num", T.StringType()),
    ("dispatching_base_num", T.StringType()),
    ("originating_base_num", T.StringType()),
    ("request_datetime", T.TimestampNTZType()),
    ("on_scene_datetime", T.TimestampNTZType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("trip_miles", T.DoubleType()),
    ("trip_time", T.LongType()),
    ("base_passenger_fare", T.DoubleType()),
    ("tolls", T.DoubleType()),
    ("bcf", T.DoubleType()),
    ("sales_tax", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("tips", T.DoubleType()),
    ("driver_pay", T.DoubleType()),
    ("shared_request_flag", T.StringType()),
    ("shared_match_flag", T.StringType()),
    ("access_a_ride_flag", T.StringType()),
    ("wav_request_flag", T.StringType()),
    ("wav_match_flag", T.StringType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Columns whose stored type drifts between monthly files; staging casts these.
DRIFTING_COLUMNS = ["DOLocationID", "PULocationID", "airport_fee", "wav_match_flag"]

# Summed per group by the daily and monthly reports, in report order.
SUMMED_MEASURES = [
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "airport_fee",
    "tips",
    "driver_pay",
]

# Money columns a refund can make negative.
MONEY_COLUMNS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
]

# Zone ids the zone lookup marks as unknown.
UNKNOWN_BOROUGH = "Unknown"

# Name of a monthly high-volume trip file; the capture group is the data month.
MONTHLY_FILE_PATTERN = r"^fhvhv_tripdata_(\d{4}-\d{2})\.parquet$"

# Substrings a catalogue link must contain to be a high-volume trip Parquet file.
DATASET_LINK_MARKERS = [".parquet", "fhvhv_tripdata"]


def staged_schema(path_column: str = "source_path") -> T.StructType:
    """Schema of the staged table: the source path followed by the 24 trip columns."""
    return T.StructType([T.StructField(path_column, T.StringType(), True)] + list(TRIP_SCHEMA.fields))
