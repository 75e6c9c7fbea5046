"""Reports that join trips to the zone and base lookups.

The lookups are dimension tables (a few hundred zones, a few dozen bases). They
are broadcast only when a size bound or count proves them small, so the join is a hash probe
inside each scan task: the trip side is never shuffled for it, and a hot zone
cannot skew it. Each task then pre-aggregates to one row per output group
(borough, borough pair, source file or base) before the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.columns import pickup_date, safe_ratio
from tripline.session import bounded_broadcast
from tripline.trips import UNKNOWN_BOROUGH


def with_borough(trips: DataFrame, zones: DataFrame, id_column: str, out: str) -> DataFrame:
    """Add ``out``: the zone's borough for ``id_column``, NULL if the id is NULL or not in zones."""
    lookup = bounded_broadcast(
        zones.select(F.col("location_id").alias(f"_{out}_id"), F.col("borough").alias(out))
    )
    return trips.join(lookup, F.col(id_column) == F.col(f"_{out}_id"), "left").drop(f"_{out}_id")


def zone_daily_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fares per pickup borough and pickup date."""
    t = with_borough(trips.select("PULocationID", "pickup_datetime", "base_passenger_fare"), zones, "PULocationID", "borough")
    return t.groupBy("borough", pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("base_passenger_fare").alias("total_base_passenger_fare")
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean distance and time between pickup and drop-off boroughs.

    Both lookups are broadcast hash probes inside the scan stage, so each task
    pre-aggregates to at most one row per borough pair before the shuffle.
    """
    t = trips.select("PULocationID", "DOLocationID", "trip_miles", "trip_time")
    t = with_borough(with_borough(t, zones, "PULocationID", "pu_borough"), zones, "DOLocationID", "do_borough")
    return t.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("trip_miles").alias("avg_trip_miles"),
        F.avg("trip_time").alias("avg_trip_time"),
    )


def tip_rate_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Tips over fares and the share of tipped trips per pickup borough (positive fares only)."""
    kept = trips.where(F.col("tips").isNotNull() & (F.col("base_passenger_fare") > 0)).select(
        "PULocationID", "tips", "base_passenger_fare"
    )
    t = with_borough(kept, zones, "PULocationID", "borough")
    return t.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n_trips"),
        safe_ratio(F.sum("tips"), F.sum("base_passenger_fare")).alias("tip_rate"),
        safe_ratio(F.count_if(F.col("tips") > 0), F.count(F.lit(1))).alias("tipped_share"),
    )


def _known_zone_flag(trips: DataFrame, zones: DataFrame, id_column: str, out: str) -> DataFrame:
    """Add boolean ``out``: the id is non-NULL, in zones, and its borough is not 'Unknown'."""
    known = bounded_broadcast(
        zones.where(F.col("borough") != UNKNOWN_BOROUGH).select(F.col("location_id").alias(f"_{out}_id"))
    )
    joined = trips.join(known, F.col(id_column) == F.col(f"_{out}_id"), "left")
    return joined.withColumn(out, F.col(f"_{out}_id").isNotNull()).drop(f"_{out}_id")


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per source file: rows, and rows whose pickup or drop-off zone is NULL, not in zones, or 'Unknown'."""
    t = trips.select("source_file", "PULocationID", "DOLocationID")
    t = _known_zone_flag(_known_zone_flag(t, zones, "PULocationID", "pu_ok"), zones, "DOLocationID", "do_ok")
    return t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("pu_ok")).alias("n_pu_unknown"),
        F.count_if(~F.col("do_ok")).alias("n_do_unknown"),
    )


def base_activity(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per dispatching base with its name and licensee, and trips whose licence disagrees with the base's."""
    b = bounded_broadcast(
        bases.select(
            F.col("base_num").alias("_base"),
            "base_name",
            "licensee",
            F.col("hvfhs_license_num").alias("_base_lic"),
        )
    )
    t = trips.select("dispatching_base_num", "hvfhs_license_num").join(
        b, F.col("dispatching_base_num") == F.col("_base"), "left"
    )
    mismatch = F.col("hvfhs_license_num").isNotNull() & F.col("_base_lic").isNotNull() & (
        F.col("hvfhs_license_num") != F.col("_base_lic")
    )
    return t.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.first("base_name", ignorenulls=True).alias("base_name"),
        F.first("licensee", ignorenulls=True).alias("licensee"),
        F.count_if(mismatch).alias("n_licence_mismatch"),
    )


# Reference SQL (DuckDB dialect) over views trip_records, zones and bases.

ZONE_DAILY_PICKUPS_SQL = """
SELECT z.borough, CAST(t.pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       sum(t.base_passenger_fare) AS total_base_passenger_fare
FROM trip_records t LEFT JOIN zones z ON t.PULocationID = z.location_id
GROUP BY 1, 2
"""

BOROUGH_FLOWS_SQL = """
SELECT pz.borough AS pu_borough, dz.borough AS do_borough, count(*) AS n_trips,
       avg(t.trip_miles) AS avg_trip_miles, avg(t.trip_time) AS avg_trip_time
FROM trip_records t
LEFT JOIN zones pz ON t.PULocationID = pz.location_id
LEFT JOIN zones dz ON t.DOLocationID = dz.location_id
GROUP BY 1, 2
"""

TIP_RATE_BY_BOROUGH_SQL = """
SELECT z.borough, count(*) AS n_trips, sum(t.tips) / sum(t.base_passenger_fare) AS tip_rate,
       count(CASE WHEN t.tips > 0 THEN 1 END) / count(*) AS tipped_share
FROM trip_records t LEFT JOIN zones z ON t.PULocationID = z.location_id
WHERE t.tips IS NOT NULL AND t.base_passenger_fare > 0
GROUP BY 1
"""

UNKNOWN_ZONE_TRIPS_SQL = """
SELECT t.source_file, count(*) AS n_rows,
       count(CASE WHEN pz.location_id IS NULL OR pz.borough = 'Unknown' THEN 1 END) AS n_pu_unknown,
       count(CASE WHEN dz.location_id IS NULL OR dz.borough = 'Unknown' THEN 1 END) AS n_do_unknown
FROM trip_records t
LEFT JOIN zones pz ON t.PULocationID = pz.location_id
LEFT JOIN zones dz ON t.DOLocationID = dz.location_id
GROUP BY 1
"""

BASE_ACTIVITY_SQL = """
SELECT t.dispatching_base_num, count(*) AS n_trips, any_value(b.base_name) AS base_name,
       any_value(b.licensee) AS licensee,
       count(CASE WHEN t.hvfhs_license_num IS NOT NULL AND b.hvfhs_license_num IS NOT NULL
                   AND t.hvfhs_license_num <> b.hvfhs_license_num THEN 1 END) AS n_licence_mismatch
FROM trip_records t LEFT JOIN bases b ON t.dispatching_base_num = b.base_num
GROUP BY 1
"""
