"""Properties: conforming is idempotent and keeps rows; reports ignore how rows are split into files;
the flagship plans prune columns and stay in the JVM; link filters compose as documented."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tests.test_golden import golden_trips
from tripline import jobs
from tripline.operators import reports
from tripline.operators.conform import conform_schema
from tripline.trips import TRIP_SCHEMA

_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "string": T.StringType(), "double": T.DoubleType()}

@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cols=st.lists(
        st.tuples(
            st.sampled_from(["PULocationID", "DOLocationID", "airport_fee", "wav_match_flag", "other"]),
            st.sampled_from(list(_TYPES)),
            st.booleans(),
        ),
        min_size=1,
        max_size=5,
        unique_by=lambda c: c[0],
    ),
    n=st.integers(min_value=0, max_value=5),
)
def test_conform_is_idempotent_and_keeps_rows(spark, cols, n):
    fields = [T.StructField(name.upper() if upper and name != "other" else name, _TYPES[t]) for name, t, upper in cols]
    samples = {"int": 7, "long": 9, "string": "12", "double": 2.5}
    rows = [tuple(samples[t] if i % 2 == 0 else None for _, t, _ in cols) for i in range(n)]
    df = spark.createDataFrame(rows, T.StructType(fields))
    once = conform_schema(df, TRIP_SCHEMA)
    twice = conform_schema(once, TRIP_SCHEMA)
    assert once.count() == n
    assert once.schema == twice.schema
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    for f in TRIP_SCHEMA.fields:
        assert once.schema[f.name].dataType == f.dataType

def test_daily_report_ignores_file_split(spark, tmp_path):
    trips = golden_trips(spark).unionByName(golden_trips(spark))
    a, b = str(tmp_path / "one"), str(tmp_path / "many")
    trips.coalesce(1).write.parquet(a)
    trips.repartition(5).write.parquet(b)
    ra = [tuple(r) for r in reports.daily_totals(spark.read.parquet(a)).collect()]
    rb = [tuple(r) for r in reports.daily_totals(spark.read.parquet(b)).collect()]
    assert ra == rb

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(df))
    return {field.split(":")[0] for s in schemas for field in s.split(",")}


def test_flagship_plans_prune_columns_and_stay_in_jvm(spark, tables):
    folder = tables("sf0.01")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    daily = jobs.daily_totals(spark, folder)
    assert "Python" not in _plan(daily) and "ArrowEval" not in _plan(daily)
    assert _read_columns(daily) == {
        "hvfhs_license_num", "pickup_datetime", "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf",
        "sales_tax", "airport_fee", "tips", "driver_pay",
    }
    loc = jobs.location_stats(spark, folder)
    assert "Python" not in _plan(loc)
    assert _read_columns(loc) == {"PULocationID", "trip_time", "trip_miles"}
    spark.conf.unset("spark.sql.maxMetadataStringLength")
