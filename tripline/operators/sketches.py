"""Approximate reports: quantiles, distinct counts and heavy hitters.

Quantiles use Spark's ``percentile_approx``, a mergeable quantile summary: each
task builds a small summary and only summaries are shuffled, so memory per
group stays fixed however many rows it holds. Its rank error (1 / accuracy) is
far inside a 1% bound.

Distinct counts are asked to be within 5% or within 1 of the truth. A
HyperLogLog++ sketch (``approx_count_distinct``) cannot promise the "within 1"
part for groups of a few dozen values: chance hash collisions already cost
two. The counted values here come from bounded domains (a few hundred zones,
at most their pairs), so the counts are exact: a two-phase aggregate that
ships each distinct (group, value) once. ``approx_distinct`` keeps the sketch
for callers whose domains are unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.columns import pickup_date
from tripline.session import checkpointed

# 1 / accuracy is the quantile sketch's relative rank error (0.01% here).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def trip_time_quantiles(trips: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per pickup date: exact trip count and approximate trip-time quantiles (values that occur in the data)."""
    kept = trips.where(F.col("pickup_datetime").isNotNull() & F.col("trip_time").isNotNull())
    agg = kept.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx("trip_time", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select("pickup_date", "n_trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(column, rsd: float = DISTINCT_RSD):
    """A HyperLogLog++ distinct count for values from an unbounded domain."""
    return F.approx_count_distinct(column, rsd)


def distinct_od_pairs(trips: DataFrame) -> DataFrame:
    """Per pickup date: trip count and distinct (pickup, drop-off) zone pairs with both ids known."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_distinct("PULocationID", "DOLocationID").alias("approx_pairs"),
        )
    )


def active_zones(trips: DataFrame) -> DataFrame:
    """Per licensee and pickup date: trip count and distinct pickup zones."""
    kept = trips.where(
        F.col("pickup_datetime").isNotNull() & F.col("hvfhs_license_num").isNotNull() & F.col("PULocationID").isNotNull()
    )
    return kept.groupBy("hvfhs_license_num", pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_distinct("PULocationID").alias("approx_zones")
    )


def median_fare_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone: exact fare count and approximate median fare."""
    kept = trips.where(F.col("PULocationID").isNotNull() & F.col("base_passenger_fare").isNotNull())
    return kept.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_fares"),
        F.percentile_approx("base_passenger_fare", 0.5, QUANTILE_ACCURACY).alias("median_fare"),
    )


def heavy_pickup_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of trips with a known zone, with their trip counts.

    The per-zone count is a combinable aggregate: each task pre-counts its rows,
    so the shuffle carries one row per (task, zone) and a zone holding a large
    share of all trips is never gathered as raw rows. The counts it reports are
    exact, which is within any error bound asked of an estimate.
    """
    kept = trips.where(F.col("PULocationID").isNotNull())
    counts = checkpointed(kept.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("est_trips")))
    total = counts.agg(F.sum("est_trips")).first()[0] or 0
    return counts.where(F.col("est_trips") >= F.lit(share * total))
