"""Crawl, discovery and transfer-log jobs against brute force in plain Python and reference SQL."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from tests.bruteforce import footer, raw_entries
from tripline import jobs

SETS = ["sf0.01", "sf0.1", "odd"]


def _pages(folder):
    return pq.read_table(os.path.join(folder, "catalogue_pages.parquet")).to_pylist()


def _log(folder):
    return pq.read_table(os.path.join(folder, "transfer_log.parquet")).to_pylist()


@pytest.mark.parametrize("table_set", SETS)
def test_landing_reconciliation_states(spark, tables, table_set):
    folder = tables(table_set)
    entries = {e["path"]: e for e in raw_entries(folder)}
    latest = {}
    for r in {r["attempt_id"]: r for r in _log(folder)}.values():
        key = (r["url"], r["dest_path"])
        if key not in latest or (r["started_at"], r["attempt_id"]) > (latest[key]["started_at"], latest[key]["attempt_id"]):
            latest[key] = r
    expected = {}
    for key, r in latest.items():
        e = entries.get("file://" + key[1])
        ok = r["exit_code"] == 0
        if ok:
            state = "lost" if e is None else ("landed" if footer(e["content"]) is not None else "bad_body")
        else:
            state = "absent" if e is None else "leftover"
        expected[key] = (r["exit_code"], None if e is None else e["length"], state)
    got = {(r.url, r.dest_path): (r.final_exit_code, r.entry_length, r.state) for r in jobs.landing_reconciliation(spark, folder).collect()}
    assert got == expected
