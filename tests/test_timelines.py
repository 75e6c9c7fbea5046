"""Trips under way, the page before each download, and row groups by date, against plain-Python versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from tests.bruteforce import footer, raw_entries
from tripline import jobs
from tripline.operators import reports

SETS = ["sf0.001", "odd"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def most_at_once(trips) -> dict:
    zones, out = defaultdict(list), {}
    for zone, start, end in trips:
        if start and end and end > start:
            zones[zone].append((start, end))
    for zone, spans in zones.items():
        now, at, changes = 0, 0, sorted([(s, 1) for s, _ in spans] + [(e, -1) for _, e in spans])
        day = changes[0][0].date()
        while day <= changes[-1][0].date():
            midnight = datetime.combine(day, time())
            while at < len(changes) and changes[at][0] <= midnight:
                now, at = now + changes[at][1], at + 1
            best, when = now, midnight
            while at < len(changes) and changes[at][0].date() == day:
                instant = changes[at][0]
                while at < len(changes) and changes[at][0] == instant:
                    now, at = now + changes[at][1], at + 1
                if now > best:
                    best, when = now, instant
            if best:
                out[zone, day] = (best, when)
            day += timedelta(days=1)
    return out


@pytest.mark.parametrize("table_set", SETS)
def test_concurrent_trips(spark, tables, table_set):
    folder = tables(table_set)
    found = jobs.concurrent_trips(spark, folder).collect()
    expected = most_at_once((t["PULocationID"], t["pickup_datetime"], t["dropoff_datetime"]) for t in table(folder, "trip_records"))
    assert {(r.PULocationID, r.day): (r.peak_trips, r.peak_at) for r in found} == expected and len(found) == len(expected)


def test_concurrent_trips_over_midnight(spark):
    moment = datetime(2024, 1, 1).replace
    rows = [
        (1, moment(hour=23), datetime(2024, 1, 5, 1)),
        (1, moment(hour=22), datetime(2024, 1, 2)),
        (1, datetime(2024, 1, 2), datetime(2024, 1, 2, 3)),
        (1, datetime(2024, 1, 2, 3), datetime(2024, 1, 2, 4)),
        (None, moment(hour=1), moment(hour=1)),
        (None, None, moment(hour=1)),
    ]
    trips = spark.createDataFrame(rows, "PULocationID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r.PULocationID, r.day): (r.peak_trips, r.peak_at) for r in reports.concurrent_trips(trips).collect()}
    assert found == most_at_once(rows) and len(found) == 5


def test_concurrent_trips_shuffles_trips_once(spark, tables):
    plan = jobs.concurrent_trips(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # the trips by zone and day, then one row a day by zone
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("FileScan") == 1


def test_concurrent_trips_of_odd_rows(spark):
    """Rows made up for the test: repeated trips, no zone, ends at midnight, and days that only the trips of earlier ones fill."""
    pick, rows = random.Random(3), []
    for _ in range(300):
        start = datetime(2024, 2, 27) + timedelta(hours=6 * pick.randrange(60))
        rows.append((pick.choice([None, 1, 2]), start, start + timedelta(hours=6 * pick.choice([-1, 0, 1, 1, 2, 3, 4, 30]))))
    rows += rows[:50] + [(3, datetime(2024, 1, 1), datetime(2024, 1, 9)), (3, datetime(2024, 2, 1), None), (None, None, None)]
    schema = "PULocationID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    found = reports.concurrent_trips(spark.createDataFrame(rows, schema)).collect()
    assert {(r.PULocationID, r.day): (r.peak_trips, r.peak_at) for r in found} == most_at_once(rows)
    assert len(found) == len({(r.PULocationID, r.day) for r in found})
    assert reports.concurrent_trips(spark.createDataFrame([], schema)).isEmpty()


class LastHrefs(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: set[str] = set()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a" and dict(attrs).get("href"):
            self.found.add(dict(attrs)["href"].strip())


@pytest.mark.parametrize("table_set", [*SETS, "sf0.1"])
def test_page_at_attempt(spark, tables, table_set):
    folder = tables(table_set)
    pages = [(p["fetched_at"], p["page_id"], LastHrefs(p["html"]).found) for p in table(folder, "catalogue_pages") if p["html"]]
    expected = set()
    for attempt in {a["attempt_id"]: a for a in table(folder, "transfer_log")}.values():
        before = [p[:2] for p in pages if p[0] <= attempt["started_at"] and attempt["url"] in p[2]]
        fetched_at, page_id = max(before, default=(None, None))
        expected.add((attempt["attempt_id"], attempt["url"], attempt["started_at"], page_id, fetched_at))
    found = [tuple(r) for r in jobs.page_at_attempt(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected)


@pytest.mark.parametrize("days", [(None, None), (date(2022, 3, 1), date(2022, 4, 15)), (date(2024, 6, 1), None)])
def test_row_groups_for_dates(spark, tables, days):
    folder, expected = tables("odd"), {}
    first, last = days[0] or date.min, days[1] or date.max
    for entry in raw_entries(folder):
        meta = footer(entry["content"])
        for k in range(meta.num_row_groups if meta else 0):
            group = meta.row_group(k)
            found = next(c.statistics for c in map(group.column, range(group.num_columns)) if c.path_in_schema == "pickup_datetime")
            low, high = (found.min, found.max) if found and found.has_min_max else (None, None)
            if low is None or high.date() >= first and low.date() <= last:
                expected[entry["path"], k] = (group.num_rows, low, high)
    rows = jobs.row_groups_for_dates(spark, folder, *days).collect()
    assert {(r.path, r.row_group): (r.num_rows, r.min_pickup, r.max_pickup) for r in rows} == expected and len(rows) == len(expected)
