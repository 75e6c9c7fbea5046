"""Trip reports against reference SQL on the generated tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from tripline import jobs
from tripline.operators import lookups, quality, reports

CASES = [
    (jobs.daily_totals, reports.DAILY_TOTALS_SQL, True),
    (jobs.saved_daily_totals, reports.DAILY_TOTALS_SQL, True),
    (jobs.monthly_totals, reports.MONTHLY_TOTALS_SQL, True),
    (jobs.location_stats, reports.PICKUP_LOCATION_STATS_SQL, False),
    (jobs.dropoff_location_stats, reports.DROPOFF_LOCATION_STATS_SQL, False),
    (jobs.daily_totals_by_licensee, reports.DAILY_TOTALS_BY_LICENSEE_SQL, False),
    (jobs.hourly_demand, reports.HOURLY_DEMAND_SQL, False),
    (jobs.airport_trip_share, reports.AIRPORT_TRIP_SHARE_SQL, False),
    (jobs.licensee_monthly_share, reports.LICENSEE_MONTHLY_SHARE_SQL, False),
    (jobs.driver_pay_ratio, reports.DRIVER_PAY_RATIO_SQL, False),
    (jobs.zone_speed_stats, reports.ZONE_SPEED_STATS_SQL, False),
    (jobs.pickup_wait_stats, reports.PICKUP_WAIT_STATS_SQL, False),
    (jobs.shared_ride_match_rate, reports.SHARED_RIDE_MATCH_RATE_SQL, False),
    (jobs.wav_fulfilment, reports.WAV_FULFILMENT_SQL, False),
    (jobs.congestion_totals, reports.CONGESTION_TOTALS_SQL, False),
    (jobs.busiest_day_per_month, reports.BUSIEST_DAY_PER_MONTH_SQL, False),
    (jobs.rolling_weekly_trips, reports.ROLLING_WEEKLY_TRIPS_SQL, False),
    (jobs.trip_distance_histogram, reports.TRIP_DISTANCE_HISTOGRAM_SQL, False),
    (jobs.od_pair_counts, reports.OD_PAIR_COUNTS_SQL, False),
    (jobs.top_od_pairs, reports.TOP_OD_PAIRS_SQL, True),
    (jobs.column_completeness, reports.COLUMN_COMPLETENESS_SQL, False),
    (jobs.zone_daily_pickups, lookups.ZONE_DAILY_PICKUPS_SQL, False),
    (jobs.borough_flows, lookups.BOROUGH_FLOWS_SQL, False),
    (jobs.tip_rate_by_borough, lookups.TIP_RATE_BY_BOROUGH_SQL, False),
    (jobs.unknown_zone_trips, lookups.UNKNOWN_ZONE_TRIPS_SQL, False),
    (jobs.base_activity, lookups.BASE_ACTIVITY_SQL, False),
    (jobs.duplicate_trips, quality.DUPLICATE_TRIPS_SQL, False),
    (jobs.dedupe_trips, quality.DEDUPE_TRIPS_SQL, False),
    (jobs.trip_validation, quality.TRIP_QUARANTINE_SQL, False),
    (jobs.late_records, quality.LATE_RECORDS_SQL, False),
    (jobs.file_month_coverage, quality.FILE_MONTH_COVERAGE_SQL, False),
    (jobs.negative_amounts, quality.NEGATIVE_AMOUNTS_SQL, False),
]


def test_weekly_sums_scan_the_trips_once(spark, tables):
    plan = jobs.rolling_weekly_trips(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, tables, table_set, job, sql, ordered):
    folder = tables(table_set)
    assert_matches_sql(job(spark, folder), sql, folder, ordered=ordered)
