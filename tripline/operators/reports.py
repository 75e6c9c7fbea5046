"""Trip reports: grouped totals, means, shares and rankings over the trip table.

Every report is a declarative aggregate, so Spark plans a partial (map-side)
aggregate before the shuffle. A hot key, such as one busy pickup zone or one
large licensee, is therefore pre-summed inside each task and never gathered as
raw rows in one place. Grouping keys are narrow (one date instead of three date
parts) to keep the shuffled rows small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.columns import pickup_date, safe_ratio, wait_seconds
from tripline.trips import SUMMED_MEASURES, TRIP_COLUMNS


def report_measures() -> list[Column]:
    """Trip count, the nine sums and the airport trip count shared by the daily and monthly reports.

    ``trip_count`` counts non-NULL licences; sums skip NULLs and are NULL for an
    all-NULL group; ``airport_trip_count`` counts positive airport fees (0 if none).
    """
    return [
        F.count("hvfhs_license_num").alias("trip_count"),
        *[F.sum(m).alias(f"total_{m}") for m in SUMMED_MEASURES],
        F.count_if(F.col("airport_fee") > 0).alias("airport_trip_count"),
    ]


def sort_by_date(df: DataFrame, keys: tuple[str, ...] = ("year", "month", "day")) -> DataFrame:
    """Ascending sort on the date keys, NULLs first, for reports with one row per day or month.

    Such a report is bounded by the calendar, so its aggregated rows are moved
    to one partition and sorted there; this skips the sampling job a range
    partitioned sort needs, while the aggregate before it stays parallel.
    """
    return df.repartition(1).sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])


def daily_totals(trips: DataFrame, time_column: str = "pickup_datetime") -> DataFrame:
    """The daily report: count and totals per pickup (year, month, day), sorted by day.

    Rows group on the pickup date (one narrow key); the three integer parts are
    derived after the aggregate, on one row per day. NULL pickups form one
    all-NULL key that sorts first. Days without trips are absent.
    """
    per_day = trips.groupBy(pickup_date(time_column).alias("_day")).agg(*report_measures())
    parts = [F.year("_day").alias("year"), F.month("_day").alias("month"), F.dayofmonth("_day").alias("day")]
    measures = [c for c in per_day.columns if c != "_day"]
    return sort_by_date(per_day.select(*parts, *measures))


def monthly_totals(trips: DataFrame, time_column: str = "pickup_datetime") -> DataFrame:
    """The daily report's count and totals per pickup (year, month), sorted by month."""
    ts = F.col(time_column)
    per_month = trips.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(*report_measures())
    return sort_by_date(per_month, ("year", "month"))


def location_stats(trips: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Per zone id: count of the non-NULL key (0 for the NULL group) and mean trip time and distance."""
    return trips.groupBy(key).agg(
        F.count(key).alias("trip_count"),
        F.avg("trip_time").alias("avg_trip_time"),
        F.avg("trip_miles").alias("avg_trip_miles"),
    )


def daily_totals_by_licensee(trips: DataFrame) -> DataFrame:
    """Trips, fares, driver pay and tips per licensee and pickup date (NULLs form their own groups)."""
    return trips.groupBy("hvfhs_license_num", pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("base_passenger_fare").alias("total_base_passenger_fare"),
        F.sum("driver_pay").alias("total_driver_pay"),
        F.sum("tips").alias("total_tips"),
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips and mean request-to-pickup wait by ISO weekday (1 = Monday) and hour of pickup."""
    t = F.col("pickup_datetime")
    return (
        trips.where(t.isNotNull())
        .groupBy((F.weekday(t) + 1).alias("day_of_week"), F.hour(t).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg(wait_seconds("pickup_datetime", "request_datetime")).alias("avg_wait_seconds"),
        )
    )


def airport_trip_share(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, trips with a recorded airport fee, those charged it, and the share."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count("airport_fee").alias("n_fee_known"),
            F.count_if(F.col("airport_fee") > 0).alias("n_airport"),
        )
        .withColumn("airport_share", safe_ratio(F.col("n_airport"), F.col("n_fee_known")))
    )


def licensee_monthly_share(trips: DataFrame) -> DataFrame:
    """Each licensee's trips and share of the month's trips.

    The window runs over the aggregated rows (one per licensee and month), so
    each window partition is tiny whatever the input size.
    """
    t = F.col("pickup_datetime")
    counts = (
        trips.where(t.isNotNull() & F.col("hvfhs_license_num").isNotNull())
        .groupBy(F.year(t).alias("year"), F.month(t).alias("month"), "hvfhs_license_num")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    month_total = F.sum("n_trips").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", safe_ratio(F.col("n_trips"), month_total))


def driver_pay_ratio(trips: DataFrame) -> DataFrame:
    """Sum of driver pay over sum of passenger fare per licensee and pickup month (fare > 0 only)."""
    t = F.col("pickup_datetime")
    return (
        trips.where(
            t.isNotNull()
            & F.col("hvfhs_license_num").isNotNull()
            & F.col("driver_pay").isNotNull()
            & (F.col("base_passenger_fare") > 0)
        )
        .groupBy("hvfhs_license_num", F.year(t).alias("year"), F.month(t).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            safe_ratio(F.sum("driver_pay"), F.sum("base_passenger_fare")).alias("pay_ratio"),
        )
    )


def zone_speed_stats(trips: DataFrame) -> DataFrame:
    """Average speed per pickup zone: total miles over total hours, positive distance and time only."""
    return (
        trips.where(F.col("PULocationID").isNotNull() & (F.col("trip_miles") > 0) & (F.col("trip_time") > 0))
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            safe_ratio(F.sum("trip_miles"), F.sum("trip_time") / 3600.0).alias("avg_mph"),
        )
    )


def pickup_wait_stats(trips: DataFrame) -> DataFrame:
    """Request-to-pickup wait per licensee: mean, greatest, and the share with an on-scene time."""
    wait = wait_seconds("pickup_datetime", "request_datetime")
    return (
        trips.where(F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy("hvfhs_license_num")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg(wait).alias("avg_wait_seconds"),
            F.max(wait).alias("max_wait_seconds"),
            safe_ratio(F.count("on_scene_datetime"), F.count(F.lit(1))).alias("on_scene_share"),
        )
    )


def _flag_rate(trips: DataFrame, request_flag: str, match_flag: str, names: tuple[str, str, str]) -> DataFrame:
    t = F.col("pickup_datetime")
    req = F.col(request_flag) == "Y"
    n_req, n_match, rate = names
    return (
        trips.where(t.isNotNull())
        .groupBy("hvfhs_license_num", F.year(t).alias("year"), F.month(t).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(req).alias(n_req),
            F.count_if(req & (F.col(match_flag) == "Y")).alias(n_match),
        )
        .withColumn(rate, safe_ratio(F.col(n_match), F.col(n_req)))
    )


def shared_ride_match_rate(trips: DataFrame) -> DataFrame:
    """Shared-ride requests, matches and match rate per licensee and pickup month."""
    return _flag_rate(
        trips, "shared_request_flag", "shared_match_flag", ("n_shared_requests", "n_shared_matches", "match_rate")
    )


def wav_fulfilment(trips: DataFrame) -> DataFrame:
    """Wheelchair-accessible requests, requests met and fulfilment rate per licensee and pickup month."""
    return _flag_rate(trips, "wav_request_flag", "wav_match_flag", ("n_wav_requests", "n_wav_matched", "fulfilment"))


def congestion_totals(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, surcharged trips and the congestion surcharge collected."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(F.col("congestion_surcharge") > 0).alias("n_surcharged"),
            F.sum("congestion_surcharge").alias("total_congestion_surcharge"),
        )
    )


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Rows per non-NULL pickup date."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def busiest_day_per_month(trips: DataFrame) -> DataFrame:
    """Each month's busiest pickup days, ties kept. The window ranks at most 31 day rows per month."""
    days = trips_per_day(trips).select(
        F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month"), "pickup_date", "n_trips"
    )
    best = F.max("n_trips").over(Window.partitionBy("year", "month"))
    return days.withColumn("_best", best).where(F.col("n_trips") == F.col("_best")).drop("_best")


def rolling_weekly_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    """Per pickup date with trips: that day's trips and those of the ``days`` calendar days ending on it.

    Each day's count is sent to the ``days`` dates it contributes to and summed
    there, a distributed range sum with one scan and no unpartitioned window.
    """
    spread = trips_per_day(trips).select(
        "pickup_date", "n_trips", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset")
    )
    sums = spread.groupBy(F.date_add("pickup_date", F.col("_offset")).alias("pickup_date")).agg(
        F.sum(F.when(F.col("_offset") == 0, F.col("n_trips"))).alias("n_trips"), F.sum("n_trips").alias("trips_7d")
    )
    return sums.where(F.col("n_trips").isNotNull())


def trip_distance_histogram(trips: DataFrame, cap: int = 30) -> DataFrame:
    """Counts per one-mile distance bucket; ``cap`` and above share a bucket, negatives are -1, NULL is NULL."""
    m = F.col("trip_miles")
    bucket = (
        F.when(m.isNull(), F.lit(None).cast("int"))
        .when(m < 0, F.lit(-1))
        .when(m >= cap, F.lit(cap))
        .otherwise(F.floor(m).cast("int"))
    )
    return trips.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_trips"))


def od_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips and mean distance and time per (pickup zone, drop-off zone) pair with both ids known."""
    return (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg("trip_miles").alias("avg_trip_miles"),
            F.avg("trip_time").alias("avg_trip_time"),
        )
    )


def top_od_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest zone pairs, ranked by trips then ids ascending.

    Spark plans the ordered limit as a per-partition top-k merged once, so only
    ``k`` rows per partition ever move.
    """
    pairs = (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    order = [F.col("n_trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "PULocationID",
        "DOLocationID",
        "n_trips",
    )


def column_completeness(trips: DataFrame, columns: list[str], group: str = "source_file") -> DataFrame:
    """Non-NULL counts of each column per group, as one long row per (group, column).

    One aggregate computes every count in a single pass; the result is then
    unpivoted, which touches only one row per group.
    """
    wide = trips.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(columns)]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{i}").alias("n_non_null")) for i, c in enumerate(columns)]
    )
    return wide.select(group, "n_rows", F.inline(pairs)).select(group, "column_name", "n_rows", "n_non_null")


# Reference SQL (DuckDB dialect) for the reports above, over a view named trip_records.

_MEASURES_SQL = """
  count(hvfhs_license_num) AS trip_count,
  sum(trip_miles) AS total_trip_miles,
  CAST(sum(trip_time) AS BIGINT) AS total_trip_time,
  sum(base_passenger_fare) AS total_base_passenger_fare,
  sum(tolls) AS total_tolls,
  sum(bcf) AS total_bcf,
  sum(sales_tax) AS total_sales_tax,
  sum(airport_fee) AS total_airport_fee,
  sum(tips) AS total_tips,
  sum(driver_pay) AS total_driver_pay,
  count(CASE WHEN airport_fee > 0 THEN 1 END) AS airport_trip_count"""

DAILY_TOTALS_SQL = f"""
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS day,{_MEASURES_SQL}
FROM trip_records
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

MONTHLY_TOTALS_SQL = f"""
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month,{_MEASURES_SQL}
FROM trip_records
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

PICKUP_LOCATION_STATS_SQL = """
SELECT PULocationID, count(PULocationID) AS trip_count,
       avg(trip_time) AS avg_trip_time, avg(trip_miles) AS avg_trip_miles
FROM trip_records GROUP BY 1
"""

DROPOFF_LOCATION_STATS_SQL = """
SELECT DOLocationID, count(DOLocationID) AS trip_count,
       avg(trip_time) AS avg_trip_time, avg(trip_miles) AS avg_trip_miles
FROM trip_records GROUP BY 1
"""

DAILY_TOTALS_BY_LICENSEE_SQL = """
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       sum(base_passenger_fare) AS total_base_passenger_fare,
       sum(driver_pay) AS total_driver_pay, sum(tips) AS total_tips
FROM trip_records GROUP BY 1, 2
"""

HOURLY_DEMAND_SQL = """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS n_trips,
       avg((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6) AS avg_wait_seconds
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

AIRPORT_TRIP_SHARE_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       count(airport_fee) AS n_fee_known,
       count(CASE WHEN airport_fee > 0 THEN 1 END) AS n_airport,
       CASE WHEN count(airport_fee) > 0
            THEN count(CASE WHEN airport_fee > 0 THEN 1 END) / count(airport_fee) END AS airport_share
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

LICENSEE_MONTHLY_SHARE_SQL = """
SELECT year, month, hvfhs_license_num, n_trips,
       n_trips / sum(n_trips) OVER (PARTITION BY year, month) AS share
FROM (SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
             CAST(month(pickup_datetime) AS INTEGER) AS month,
             hvfhs_license_num, count(*) AS n_trips
      FROM trip_records
      WHERE pickup_datetime IS NOT NULL AND hvfhs_license_num IS NOT NULL
      GROUP BY 1, 2, 3)
"""

DRIVER_PAY_RATIO_SQL = """
SELECT hvfhs_license_num, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS n_trips,
       sum(driver_pay) / sum(base_passenger_fare) AS pay_ratio
FROM trip_records
WHERE pickup_datetime IS NOT NULL AND hvfhs_license_num IS NOT NULL
  AND driver_pay IS NOT NULL AND base_passenger_fare > 0
GROUP BY 1, 2, 3
"""

ZONE_SPEED_STATS_SQL = """
SELECT PULocationID, count(*) AS n_trips, sum(trip_miles) / (sum(trip_time) / 3600.0) AS avg_mph
FROM trip_records
WHERE PULocationID IS NOT NULL AND trip_miles > 0 AND trip_time > 0
GROUP BY 1
"""

PICKUP_WAIT_STATS_SQL = """
SELECT hvfhs_license_num, count(*) AS n_trips,
       avg((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6) AS avg_wait_seconds,
       max((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6) AS max_wait_seconds,
       count(on_scene_datetime) / count(*) AS on_scene_share
FROM trip_records
WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1
"""

SHARED_RIDE_MATCH_RATE_SQL = """
SELECT hvfhs_license_num, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS n_trips,
       count(CASE WHEN shared_request_flag = 'Y' THEN 1 END) AS n_shared_requests,
       count(CASE WHEN shared_request_flag = 'Y' AND shared_match_flag = 'Y' THEN 1 END) AS n_shared_matches,
       CASE WHEN count(CASE WHEN shared_request_flag = 'Y' THEN 1 END) > 0
            THEN count(CASE WHEN shared_request_flag = 'Y' AND shared_match_flag = 'Y' THEN 1 END)
                 / count(CASE WHEN shared_request_flag = 'Y' THEN 1 END) END AS match_rate
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

WAV_FULFILMENT_SQL = """
SELECT hvfhs_license_num, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS n_trips,
       count(CASE WHEN wav_request_flag = 'Y' THEN 1 END) AS n_wav_requests,
       count(CASE WHEN wav_request_flag = 'Y' AND wav_match_flag = 'Y' THEN 1 END) AS n_wav_matched,
       CASE WHEN count(CASE WHEN wav_request_flag = 'Y' THEN 1 END) > 0
            THEN count(CASE WHEN wav_request_flag = 'Y' AND wav_match_flag = 'Y' THEN 1 END)
                 / count(CASE WHEN wav_request_flag = 'Y' THEN 1 END) END AS fulfilment
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

CONGESTION_TOTALS_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       count(CASE WHEN congestion_surcharge > 0 THEN 1 END) AS n_surcharged,
       sum(congestion_surcharge) AS total_congestion_surcharge
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

BUSIEST_DAY_PER_MONTH_SQL = """
SELECT year, month, pickup_date, n_trips FROM (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, d AS pickup_date, n_trips,
         max(n_trips) OVER (PARTITION BY year(d), month(d)) AS best
  FROM (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS n_trips
        FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1))
WHERE n_trips = best
"""

ROLLING_WEEKLY_TRIPS_SQL = """
WITH days AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips
              FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT a.pickup_date, a.n_trips, CAST(sum(b.n_trips) AS BIGINT) AS trips_7d
FROM days a JOIN days b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.n_trips
"""

TRIP_DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN trip_miles IS NULL THEN NULL WHEN trip_miles < 0 THEN -1
                 WHEN trip_miles >= 30 THEN 30 ELSE floor(trip_miles) END AS INTEGER) AS bucket_start,
       count(*) AS n_trips
FROM trip_records GROUP BY 1
"""

OD_PAIR_COUNTS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS n_trips,
       avg(trip_miles) AS avg_trip_miles, avg(trip_time) AS avg_trip_time
FROM trip_records WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
"""

TOP_OD_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, n_trips
FROM (SELECT PULocationID, DOLocationID, count(*) AS n_trips FROM trip_records
      WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2)
ORDER BY n_trips DESC, PULocationID, DOLocationID
LIMIT 20
"""

COLUMN_COMPLETENESS_SQL = f"""
SELECT source_file, column_name, n_rows, n_non_null FROM (
  SELECT source_file, count(*) AS n_rows, {", ".join(f"count({c}) AS {c}" for c in TRIP_COLUMNS)}
  FROM trip_records GROUP BY source_file)
UNPIVOT (n_non_null FOR column_name IN ({", ".join(TRIP_COLUMNS)}))
"""


def concurrent_trips(trips: DataFrame) -> DataFrame:
    """The most trips under way at once, per pickup zone and day, and the first instant of the day with so many.

    A trip is under way from its pickup until just before its drop-off; one without
    both, or that ends no later than it begins, doesn't count. Trips are shuffled once, to the
    days on which they start and end. Each day of a zone is swept on its own, and the number of
    trips that each midnight finds under way comes from the days' sums, so a busy zone is spread over its days.
    """
    rows = trips.where("dropoff_datetime > pickup_datetime")
    touched = F.array_distinct(F.array(F.to_date("pickup_datetime"), F.to_date("dropoff_datetime")))
    rows = rows.select("PULocationID", "pickup_datetime", "dropoff_datetime", F.explode(touched).alias("day")).repartition("PULocationID", "day")
    changes = F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("n")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("n")))
    events = rows.select("PULocationID", "day", F.inline(changes)).where(F.to_date("at") == F.col("day"))
    # a range takes in all starts and ends of one instant
    sweep = Window.partitionBy("PULocationID", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        events.withColumn("running", F.sum("n").over(sweep))
        .groupBy("PULocationID", "day")
        .agg(F.sum("n").alias("n"), F.min(F.struct((-F.col("running")).alias("fewer"), "at")).alias("peak"), F.min("at").alias("first"))
    )
    by_day = Window.partitionBy("PULocationID").orderBy("day")
    carried = F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.withColumn("carried", carried).withColumn("next_day", F.lead("day").over(by_day))
    # days on which no trip starts or ends keep the number that the day before them leaves under way
    left = F.col("carried") + F.col("n")
    last = F.coalesce(F.when(left > 0, F.date_sub("next_day", 1)), F.col("day"))
    days = days.select("*", left.alias("left"), F.explode(F.sequence("day", last)).alias("on"))
    midnight, later = F.col("on").cast("timestamp_ntz"), F.col("on") > F.col("day")
    at_midnight = (F.col("first") > midnight) & (F.col("peak.fewer") >= 0)
    return days.select(
        "PULocationID",
        F.col("on").alias("day"),
        F.when(later, F.col("left")).otherwise(F.col("carried") - F.when(at_midnight, 0).otherwise(F.col("peak.fewer"))).alias("peak_trips"),
        F.when(later | at_midnight, midnight).otherwise(F.col("peak.at")).alias("peak_at"),
    ).where("peak_trips > 0")
