"""Schema and month audits against values worked out with PyArrow, one landed entry at a time."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.bruteforce import footer, raw_entries
from tests.helpers import assert_same_rows
from tripline import jobs
from tripline.trips import TRIP_COLUMNS

MONTHLY = re.compile(r"fhvhv_tripdata_(\d{4}-\d{2})\.parquet")


@pytest.fixture(params=["sf0.01", "odd"])
def landed_files(request, tables):
    """The table folder and, for each readable entry: path, month or None, size, rows and leaves."""
    folder, found = tables(request.param), []
    for e in raw_entries(folder):
        m = footer(e["content"])
        if m is not None:
            month = MONTHLY.fullmatch(e["path"].rsplit("/", 1)[-1])
            leaves = [(m.schema.column(i).path, m.schema.column(i).physical_type) for i in range(m.num_columns)]
            found.append((e["path"], month and month[1], e["length"], m.num_rows, leaves))
    return folder, found


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_column_drift_summary(spark, landed_files):
    folder, files = landed_files
    names = defaultdict(lambda: (set(), set(), set()))
    for path, _, _, _, leaves in files:
        for name, kind in leaves:
            for seen, value in zip(names[name.lower()], (name, kind, path)):
                seen.add(value)
    expected = [(k, sorted(a), sorted(b), len(c), len({f[0] for f in files}) - len(c)) for k, (a, b, c) in names.items()]
    assert_same_rows(_rows(jobs.column_drift_summary(spark, folder)), expected)


def test_miscased_columns(spark, landed_files):
    folder, files = landed_files
    contract = {c.lower(): c for c in TRIP_COLUMNS}
    expected = [(f[0], n, contract[n.lower()]) for f in files for n, _ in f[4] if n not in TRIP_COLUMNS and n.lower() in contract]
    assert expected
    assert_same_rows(_rows(jobs.miscased_columns(spark, folder)), expected)


def test_schema_drift_timeline(spark, landed_files):
    folder, files = landed_files
    months = defaultdict(set)
    for _, month, _, _, leaves in files:
        for leaf in leaves if month else []:
            months[leaf].add(month)
    expected = [(*leaf, min(m), max(m), len(m)) for leaf, m in months.items()]
    assert_same_rows(_rows(jobs.schema_drift_timeline(spark, folder)), expected)


def test_raw_zone_month_rows(spark, landed_files):
    folder, files = landed_files
    months = defaultdict(list)
    for _, month, size, rows, _ in files:
        if month:
            months[month].append((size, rows))
    expected = [(m, len(x), sum(r for _, r in x), len({s for s, _ in x})) for m, x in months.items()]
    assert_same_rows(_rows(jobs.raw_zone_month_rows(spark, folder)), expected)


def test_staging_path_map(spark, landed_files):
    folder, files = landed_files
    expected = [(f[0], f[0].replace("/data/landing/", "/data/staging/", 1)) for f in files]
    assert_same_rows(_rows(jobs.staging_path_map(spark, folder)), expected)
