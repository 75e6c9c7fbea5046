"""Downloads from the release pages, the analysts' trip table and the demand forecast, against plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.bruteforce import footer, raw_entries, staged_rows
from tests.helpers import assert_same_rows
from tests.test_timelines import LastHrefs, table
from tripline import jobs
from tripline.operators import reports
from tripline.trips import staged_schema

SETS = ["sf0.001", "odd"]


def whole(content: bytes) -> bool:
    try:
        return footer(content) is not None and pq.read_table(pa.BufferReader(content)) is not None
    except Exception:
        return False


def downloads(folder: str) -> dict[str, tuple]:
    """Per link: file name, outcome and content."""
    found = {h for p in table(folder, "release_pages") if p["html"] for h in LastHrefs(p["html"]).found}
    found = {h for h in found if ".parquet" in h and "fhvhv_tripdata" in h}
    names = Counter(h.rsplit("/", 1)[-1] for h in found)
    served, out = {r["url"]: r for r in table(folder, "source_files")}, {}
    for link in found:
        name, answer = link.rsplit("/", 1)[-1], served.get(link)
        if name in ("", ".", "..") or names[name] > 1:
            out[link] = name, "rejected", None
        elif answer is None or answer["declared_length"] not in (None, len(answer["content"])):
            out[link] = name, "failed", None
        else:
            out[link] = name, "landed", answer["content"]
    return out


@pytest.mark.parametrize("table_set", SETS)
def test_fetch_and_audit(spark, tables, table_set):
    folder, expected = tables(table_set), []
    for link, (name, outcome, content) in downloads(folder).items():
        meta = footer(content) if content is not None else None
        counts = (meta.num_rows, meta.num_columns, meta.num_row_groups) if meta else (None,) * 3
        known = (len(content), meta is not None) if content is not None else (None, None)
        expected.append((link, name, outcome, *known, *counts))
    assert_same_rows([tuple(r) for r in jobs.fetch_and_audit(spark, folder).collect()], expected)


@pytest.mark.parametrize("table_set", SETS)
def test_release_to_daily_report(spark, tables, table_set):
    folder = tables(table_set)
    entries = [{"path": link, "content": c} for link, (_, _, c) in downloads(folder).items() if c is not None and whole(c)]
    expected = reports.daily_totals(spark.createDataFrame(staged_rows(folder, entries), staged_schema()))
    found = jobs.release_to_daily_report(spark, folder)
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()], ordered=True)


@pytest.mark.parametrize("table_set", SETS)
def test_analysis_trip_table(spark, tables, table_set):
    folder, newest = tables(table_set), {}
    for e in raw_entries(folder):
        if whole(e["content"]) and footer(e["content"]).num_rows:
            name = e["path"].rsplit("/", 1)[-1]
            newest[name] = max(newest.get(name, e), e, key=lambda x: (x["modified_at"], x["path"]))
    zones = {z["location_id"]: (z["borough"], z["zone"]) for z in table(folder, "zones")}
    bases = {b["base_num"]: (b["base_name"], b["licensee"]) for b in table(folder, "bases")}
    nothing = (None, None)
    trips = {r[1:] for r in staged_rows(folder, list(newest.values()))}
    expected = [(*t, *zones.get(t[7], nothing), *zones.get(t[8], nothing), *bases.get(t[1], nothing)) for t in trips]
    assert_same_rows([tuple(r) for r in jobs.analysis_trip_table(spark, folder).collect()], expected)


@pytest.mark.parametrize("table_set", [*SETS, "sf0.1"])
def test_demand_forecast_beats_last_week(spark, tables, table_set):
    folder, first = tables(table_set), date(2024, 10, 1)
    counts, zones = defaultdict(int), set()
    for t in table(folder, "trip_records"):
        if t["pickup_datetime"] and t["PULocationID"] is not None:
            counts[t["PULocationID"], t["pickup_datetime"].date()] += 1
            if t["pickup_datetime"].date() < first:
                zones.add(t["PULocationID"])
    days = [first + timedelta(days=i) for i in range(92)]
    found = {(r.PULocationID, r.day): r for r in jobs.zone_demand_forecast(spark, folder).collect()}
    assert set(found) == {(z, d) for z in zones for d in days}
    assert all(r.n_trips == counts[k] and r.forecast >= 0 for k, r in found.items())
    error = sum((r.forecast - r.n_trips) ** 2 for r in found.values())
    repeated = sum((counts[z, first - timedelta(days=7 - i % 7)] - counts[z, d]) ** 2 for z in zones for i, d in enumerate(days))
    assert error <= repeated
