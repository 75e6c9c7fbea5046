"""Approximate reports checked against exact answers, and the fare model against NumPy least squares."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tripline import jobs

SETS = ["sf0.01", "sf0.1", "odd"]


def _trips(folder):
    return os.path.join(folder, "trip_records.parquet")


def _rank_ok(sorted_values, value, q, tol):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= tol * n for r in ranks)


@pytest.mark.parametrize("table_set", SETS)
def test_trip_time_quantiles_within_rank_error(spark, tables, table_set):
    folder = tables(table_set)
    rows = duckdb.sql(
        f"SELECT CAST(pickup_datetime AS DATE) d, trip_time FROM '{_trips(folder)}' "
        "WHERE pickup_datetime IS NOT NULL AND trip_time IS NOT NULL"
    ).fetchall()
    per_day = defaultdict(list)
    for d, t in rows:
        per_day[d].append(t)
    got = jobs.approx_trip_time_quantiles(spark, folder).collect()
    assert len(got) == len(per_day)
    for r in got:
        values = sorted(per_day[r.pickup_date])
        assert r.n_trips == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, 0.01), (r, q)


@pytest.mark.parametrize("table_set", SETS)
def test_median_fare_within_rank_error(spark, tables, table_set):
    folder = tables(table_set)
    rows = duckdb.sql(
        f"SELECT PULocationID, base_passenger_fare FROM '{_trips(folder)}' "
        "WHERE PULocationID IS NOT NULL AND base_passenger_fare IS NOT NULL"
    ).fetchall()
    per_zone = defaultdict(list)
    for z, f in rows:
        per_zone[z].append(f)
    got = jobs.approx_median_fare_by_zone(spark, folder).collect()
    assert len(got) == len(per_zone)
    for r in got:
        values = sorted(per_zone[r.PULocationID])
        assert r.n_fares == len(values) and _rank_ok(values, r.median_fare, 0.5, 0.01)


@pytest.mark.parametrize("table_set", SETS)
def test_distinct_counts_within_five_percent(spark, tables, table_set):
    folder = tables(table_set)
    exact_pairs = dict(
        duckdb.sql(
            f"SELECT CAST(pickup_datetime AS DATE), count(DISTINCT (PULocationID, DOLocationID)) "
            f"FILTER (WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL) "
            f"FROM '{_trips(folder)}' WHERE pickup_datetime IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for r in jobs.approx_distinct_od_pairs(spark, folder).collect():
        e = exact_pairs[r.pickup_date]
        assert abs(r.approx_pairs - e) <= max(1, 0.05 * e)
    exact_zones = {
        (a, b): c
        for a, b, c in duckdb.sql(
            f"SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE), count(DISTINCT PULocationID) "
            f"FROM '{_trips(folder)}' WHERE pickup_datetime IS NOT NULL AND hvfhs_license_num IS NOT NULL "
            "AND PULocationID IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = jobs.approx_active_zones(spark, folder).collect()
    assert len(got) == len(exact_zones)
    for r in got:
        e = exact_zones[(r.hvfhs_license_num, r.pickup_date)]
        assert abs(r.approx_zones - e) <= max(1, 0.05 * e)


@pytest.mark.parametrize("table_set", SETS)
def test_heavy_hitters_bounds(spark, tables, table_set):
    folder = tables(table_set)
    counts = dict(
        duckdb.sql(
            f"SELECT PULocationID, count(*) FROM '{_trips(folder)}' WHERE PULocationID IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r.PULocationID: r.est_trips for r in jobs.approx_heavy_pickup_zones(spark, folder).collect()}
    for z, c in counts.items():
        if c >= 0.01 * n:
            assert z in got
    for z, est in got.items():
        assert counts[z] >= 0.005 * n and abs(est - counts[z]) <= 0.001 * n


@pytest.mark.parametrize("table_set", SETS)
def test_fare_model_matches_numpy(spark, tables, table_set):
    folder = tables(table_set)
    rows = duckdb.sql(
        f"SELECT hvfhs_license_num, base_passenger_fare, trip_miles, trip_time FROM '{_trips(folder)}' "
        "WHERE hvfhs_license_num IS NOT NULL AND base_passenger_fare > 0 AND trip_miles > 0 AND trip_time > 0"
    ).fetchall()
    per = defaultdict(list)
    for lic, y, x1, t in rows:
        per[lic].append((y, x1, t / 60.0))
    got = {r.hvfhs_license_num: r for r in jobs.fare_linear_model(spark, folder).collect()}
    assert set(got) == set(per)
    for lic, obs in per.items():
        a = np.array(obs)
        design = np.column_stack([np.ones(len(a)), a[:, 1], a[:, 2]])
        coef, *_ = np.linalg.lstsq(design, a[:, 0], rcond=None)
        resid = a[:, 0] - design @ coef
        r2 = 1 - (resid @ resid) / ((a[:, 0] - a[:, 0].mean()) @ (a[:, 0] - a[:, 0].mean()))
        r = got[lic]
        assert r.n_rows == len(a)
        assert np.allclose([r.intercept, r.per_mile, r.per_minute, r.r2], [*coef, r2], rtol=1e-6, atol=1e-6)
