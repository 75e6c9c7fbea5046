"""Data-quality checks on trip rows: repeats, validity rules, late rows and per-file profiles.

Trip rows have no key, so repeats are found by grouping on every column. Spark
pre-aggregates identical rows inside each task before the shuffle, which keeps
the exchanged volume near the number of distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.columns import file_month_bounds
from tripline.session import bounded_broadcast
from tripline.trips import MONEY_COLUMNS


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row that occurs two or more times, with ``n_copies``; NULL equals NULL."""
    return trips.groupBy(*_cols(trips)).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Every distinct row exactly once, columns unchanged."""
    return trips.dropDuplicates()


# Validity rules in the ascending order of their names, so each row's reasons come out sorted.
VALIDATION_RULES = [
    "bad_distance",
    "bad_duration",
    "dropoff_before_pickup",
    "negative_fare",
    "no_pickup",
    "unknown_zone",
]


def _rule_conditions(pu_known: Column, do_known: Column) -> dict[str, Column]:
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return {
        "bad_distance": F.col("trip_miles").isNull() | (F.col("trip_miles") < 0),
        "bad_duration": F.col("trip_time").isNull() | (F.col("trip_time") <= 0),
        "dropoff_before_pickup": pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup),
        "negative_fare": F.coalesce(F.col("base_passenger_fare") < 0, F.lit(False)),
        "no_pickup": pickup.isNull(),
        "unknown_zone": ~(pu_known & do_known),
    }


def validate_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip row with ``reasons``: the names of the rules it fails, sorted, empty if none.

    Zone ids are checked against a broadcast set of known ids (size checked), so
    the trip side is not shuffled.
    """
    ids = zones.select(F.col("location_id").alias("_zid"), F.lit(True).alias("_known"))
    pu = bounded_broadcast(ids.withColumnRenamed("_zid", "_pu_zid").withColumnRenamed("_known", "_pu_known"))
    do = bounded_broadcast(ids.withColumnRenamed("_zid", "_do_zid").withColumnRenamed("_known", "_do_known"))
    cols = trips.columns
    t = trips.join(pu, F.col("PULocationID") == F.col("_pu_zid"), "left").join(
        do, F.col("DOLocationID") == F.col("_do_zid"), "left"
    )
    cond = _rule_conditions(F.coalesce(F.col("_pu_known"), F.lit(False)), F.coalesce(F.col("_do_known"), F.lit(False)))
    flags = F.array(*[F.when(cond[name], F.lit(name)) for name in VALIDATION_RULES])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return t.select(*[F.col(f"`{c}`") for c in cols], reasons.alias("reasons"))


def write_validated(validated: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write every validated row once, partitioned by ``quarantined``; one pass over the trips.

    ``<target>/quarantined=false`` is the clean table and ``<target>/quarantined=true``
    the quarantine with its reasons. Readers prune to one side by the partition.
    """
    flagged = validated.withColumn("quarantined", F.size("reasons") > 0)
    flagged.write.mode(mode).partitionBy("quarantined").parquet(target)


def quarantine(validated: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with their reasons."""
    return validated.where(F.size("reasons") > 0)


def clean_rows(validated: DataFrame) -> DataFrame:
    """Rows passing every rule, without the reasons column."""
    return validated.where(F.size("reasons") == 0).drop("reasons")


def rule_counts(validated: DataFrame) -> DataFrame:
    """Number of rows failing each rule (rules no row fails are listed with 0)."""
    per_rule = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.array_contains("reasons", r).cast("long").alias("hit")) for r in VALIDATION_RULES]
    )
    return validated.select(F.inline(per_rule)).groupBy("rule").agg(F.sum("hit").alias("n_rows"))


def late_records(trips: DataFrame) -> DataFrame:
    """Rows whose pickup lies outside the month named by their source file: 'early' or 'late'."""
    start, end = file_month_bounds("source_file")
    t = F.col("pickup_datetime")
    direction = F.when(t < start, F.lit("early")).when(t >= end, F.lit("late"))
    return (
        trips.select("source_file", "pickup_datetime", "hvfhs_license_num", "PULocationID", direction.alias("direction"))
        .where(F.col("direction").isNotNull())
    )


def file_month_coverage(trips: DataFrame) -> DataFrame:
    """Per source file: rows, NULL pickups, pickups before and after the file's month, and the pickup range."""
    start, end = file_month_bounds("source_file")
    t = F.col("pickup_datetime")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNull()).alias("n_null_pickup"),
        F.count_if(t < start).alias("n_early"),
        F.count_if(t >= end).alias("n_late"),
        F.min(t).alias("min_pickup"),
        F.max(t).alias("max_pickup"),
    )


def negative_amounts(trips: DataFrame, money_columns: list[str] | None = None) -> DataFrame:
    """Per source file: rows, rows with any negative money amount, negative fares and their sum."""
    money = money_columns or MONEY_COLUMNS
    any_negative = F.lit(False)
    for c in money:
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    fare = F.col("base_passenger_fare")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_negative).alias("n_negative_rows"),
        F.count_if(fare < 0).alias("n_negative_fare"),
        F.sum(F.when(fare < 0, fare)).alias("sum_negative_fare"),
    )


# Reference SQL (DuckDB dialect) over views trip_records and zones.

_TRIP_COLUMN_LIST = """source_file, hvfhs_license_num, dispatching_base_num, originating_base_num,
       request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee,
       tips, driver_pay, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag,
       wav_match_flag"""

DUPLICATE_TRIPS_SQL = f"""
SELECT {_TRIP_COLUMN_LIST}, count(*) AS n_copies
FROM trip_records GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_TRIPS_SQL = f"""
SELECT DISTINCT {_TRIP_COLUMN_LIST} FROM trip_records
"""

TRIP_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_TRIP_COLUMN_LIST},
    list_filter([
      CASE WHEN trip_miles IS NULL OR trip_miles < 0 THEN 'bad_distance' END,
      CASE WHEN trip_time IS NULL OR trip_time <= 0 THEN 'bad_duration' END,
      CASE WHEN pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                AND dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup' END,
      CASE WHEN base_passenger_fare < 0 THEN 'negative_fare' END,
      CASE WHEN pickup_datetime IS NULL THEN 'no_pickup' END,
      CASE WHEN PULocationID IS NULL OR DOLocationID IS NULL
                OR PULocationID NOT IN (SELECT location_id FROM zones)
                OR DOLocationID NOT IN (SELECT location_id FROM zones) THEN 'unknown_zone' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM trip_records)
WHERE len(reasons) > 0
"""

LATE_RECORDS_SQL = """
SELECT source_file, pickup_datetime, hvfhs_license_num, PULocationID,
       CASE WHEN pickup_datetime < m THEN 'early' ELSE 'late' END AS direction
FROM (SELECT *, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP) AS m
      FROM trip_records)
WHERE pickup_datetime < m OR pickup_datetime >= m + INTERVAL 1 MONTH
"""

FILE_MONTH_COVERAGE_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(CASE WHEN pickup_datetime IS NULL THEN 1 END) AS n_null_pickup,
       count(CASE WHEN pickup_datetime < m THEN 1 END) AS n_early,
       count(CASE WHEN pickup_datetime >= m + INTERVAL 1 MONTH THEN 1 END) AS n_late,
       min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup
FROM (SELECT *, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP) AS m
      FROM trip_records)
GROUP BY 1
"""

NEGATIVE_AMOUNTS_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(CASE WHEN base_passenger_fare < 0 OR tolls < 0 OR bcf < 0 OR sales_tax < 0
                       OR congestion_surcharge < 0 OR airport_fee < 0 OR tips < 0 OR driver_pay < 0
                  THEN 1 END) AS n_negative_rows,
       count(CASE WHEN base_passenger_fare < 0 THEN 1 END) AS n_negative_fare,
       sum(CASE WHEN base_passenger_fare < 0 THEN base_passenger_fare END) AS sum_negative_fare
FROM trip_records GROUP BY 1
"""
