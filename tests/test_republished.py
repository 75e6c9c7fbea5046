"""Files fetched again, changes that a publisher made, and copies with all columns, against plain-Python versions."""

from __future__ import annotations

import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.bruteforce import footer, raw_entries, staged_rows
from tests.helpers import assert_same_rows
from tests.test_releases import whole
from tests.test_timelines import table
from tripline import jobs
from tripline.operators import reports
from tripline.plans import report_upsert, republished, staged_copies, staging
from tripline.session import scratch_dir
from tripline.sources.tables import read_table
from tripline.trips import staged_schema

SETS = ["sf0.001", "sf0.01", "odd"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def served(folder: str) -> dict[str, dict]:
    return {r["url"]: r for r in table(folder, "source_files")}


def complete(answer: dict | None) -> bool:
    return answer is not None and answer["declared_length"] in (None, len(answer["content"]))


def published(folder: str) -> dict[str, bytes]:
    """Per whole landed entry, the whole file that its address serves now."""
    answers, latest = served(folder), {}
    for a in sorted(table(folder, "transfer_log"), key=lambda a: (a["started_at"], a["attempt_id"])):
        latest["file://" + a["dest_path"]] = a["url"]
    found = {e["path"]: answers.get(latest.get(e["path"])) for e in raw_entries(folder) if whole(e["content"])}
    return {path: a["content"] for path, a in found.items() if complete(a) and whole(a["content"])}


@pytest.mark.parametrize("table_set", SETS)
def test_refetch_failed(spark, tables, table_set):
    folder, work, expected = tables(table_set), scratch_dir(spark, "t-refetch"), []
    attempts = {a["attempt_id"]: a for a in table(folder, "transfer_log")}.values()
    answers = served(folder)
    for url, dest in {(a["url"], a["dest_path"]) for a in attempts}:
        own = sorted((a for a in attempts if (a["url"], a["dest_path"]) == (url, dest)), key=lambda a: (a["started_at"], a["attempt_id"]))
        if own[-1]["exit_code"] == 0:
            continue
        answer = answers.get(url)
        code = 8 if answer is None else 0 if complete(answer) else 4
        landed = (len(answer["content"]), footer(answer["content"]) is not None) if code == 0 else (None, None)
        expected.append((url, dest, own[-1]["attempt_id"], code, len(own) + 1, *landed))
    got = rows(jobs.refetch_failed(spark, folder, work))
    assert_same_rows(got, expected)

    log = read_table(spark, folder, "transfer_log")
    new = spark.read.parquet(f"{work}/transfer_log")
    assert new.count() == len(expected)
    assert new.join(log, "attempt_id").isEmpty()
    again = republished.refetch_failed(log.unionByName(new), read_table(spark, folder, "source_files"), f"{work}/landed", f"{work}/second")
    assert {r[:2] for r in rows(again)} == {r[:2] for r in expected if r[3] != 0}


def test_refetch_replaces_partial_files_and_tells_failures_apart(spark, tmp_path):
    # made-up addresses and contents
    log = spark.createDataFrame(
        [(i, f"https://x/{name}", f"/in/{name}", None, None, None, "") for i, name in enumerate(["good", "short", "gone"])],
        "attempt_id long, url string, dest_path string, started_at timestamp_ntz, finished_at timestamp_ntz, exit_code int, stderr string",
    )
    answers = spark.createDataFrame([("https://x/good", 5, b"hello"), ("https://x/short", 9, b"hello")], "url string, declared_length long, content binary")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good").write_bytes(b"hel")
    got = republished.refetch_failed(log, answers, str(tmp_path), str(tmp_path / "log"))
    assert {(r.url[-4:], r.exit_code, r.length, r.readable) for r in got.collect()} == {("good", 0, 5, False), ("hort", 4, None, None), ("gone", 8, None, None)}
    assert (tmp_path / "in" / "good").read_bytes() == b"hello"
    assert [f.name for f in (tmp_path / "in").iterdir() if not f.name.startswith(".")] == ["good"]


@pytest.mark.parametrize("table_set", SETS)
def test_republished_trip_changes(spark, tables, table_set):
    folder = tables(table_set)
    now = published(folder)
    old = Counter(staged_rows(folder, [e for e in raw_entries(folder) if e["path"] in now]))
    new = Counter(staged_rows(folder, [{"path": p, "content": c} for p, c in now.items()]))
    expected = [(*trip, old[trip], new[trip]) for trip in old.keys() | new.keys() if old[trip] != new[trip]]
    work = scratch_dir(spark, "t-changes")
    assert_same_rows(rows(jobs.republished_trip_changes(spark, folder, work)), expected)
    left_out = {r.path for r in spark.read.parquet(f"{work}/not_compared").collect()}
    assert left_out == {e["path"] for e in raw_entries(folder)} - now.keys()


@pytest.mark.parametrize("table_set", SETS)
def test_refresh_republished_files(spark, tables, table_set):
    folder, work = tables(table_set), scratch_dir(spark, "t-refresh")
    now = published(folder)
    entries = [{"path": e["path"], "content": now.get(e["path"], e["content"])} for e in raw_entries(folder) if whole(e["content"])]
    expected = rows(reports.daily_totals(spark.createDataFrame(staged_rows(folder, entries), staged_schema())))
    assert_same_rows(rows(jobs.refresh_republished_files(spark, folder, work)), expected, ordered=True)
    files = spark.read.parquet(f"{work}/staged").inputFiles()
    assert_same_rows(rows(jobs.refresh_republished_files(spark, folder, work)), expected, ordered=True)
    assert sorted(spark.read.parquet(f"{work}/staged").inputFiles()) == sorted(files)
    assert spark.read.parquet(f"{work}/changes").isEmpty()


def as_parquet(columns: dict) -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


def test_withdrawn_trips_leave_table_and_report(spark, tables):
    """A made-up publisher serves one file without its rows, and another cut short."""
    folder = tables("sf0.001")
    entries = [e for e in raw_entries(folder) if whole(e["content"]) and footer(e["content"]).num_rows]
    gone, kept = entries[0], entries[1:]
    blank = io.BytesIO()
    pq.write_table(pq.read_table(io.BytesIO(gone["content"])).slice(0, 0), blank)
    log = [(i, e["path"], e["path"].removeprefix("file://"), None) for i, e in enumerate(entries)]
    answers = [(gone["path"], None, blank.getvalue())] + [(e["path"], len(e["content"]), e["content"][:-9]) for e in kept]
    work = scratch_dir(spark, "t-withdrawn")
    files = read_table(spark, folder, "raw_files")
    trips, _ = staging.stage_directory(spark, files, f"{work}/staged", copy_root=f"{work}/copies", skip_unreadable=True)
    report_upsert.write_report(reports.daily_totals(trips), f"{work}/report")
    republished.refresh_republished(
        spark,
        files,
        spark.createDataFrame(log, "attempt_id long, url string, dest_path string, started_at timestamp_ntz"),
        spark.createDataFrame(answers, "url string, declared_length long, content binary"),
        f"{work}/staged",
        f"{work}/report",
        f"{work}/landed",
        f"{work}/copies",
    )
    left = staged_rows(folder, kept)
    assert spark.read.parquet(f"{work}/staged").count() == len(left)
    expected = reports.daily_totals(spark.createDataFrame(left, staged_schema())) if left else spark.createDataFrame([], report_upsert.REPORT_SCHEMA)
    assert_same_rows(rows(report_upsert.read_report(spark, f"{work}/report")), rows(expected), ordered=True)


STEADY = {"DOLocationID": "bigint", "PULocationID": "bigint", "airport_fee": "double"}
TYPES = {"string": "string", "int32": "int", "int64": "bigint", "double": "double", "timestamp[ms]": "timestamp_ntz", "timestamp[us]": "timestamp_ntz"}


@pytest.mark.parametrize("table_set", SETS)
def test_staged_copies_keep_every_column(spark, tables, table_set):
    folder, expected = tables(table_set), []
    for e in raw_entries(folder):
        if not whole(e["content"]):
            continue
        t = pq.read_table(io.BytesIO(e["content"]))
        spelling = {c.lower(): c for c in STEADY}
        columns = [(spelling.get(f.name.lower(), f.name), TYPES[str(f.type)], len(t) - t[f.name].null_count) for f in t.schema]
        names = {c for c, _, _ in columns}
        columns += [(c, STEADY[c], 0) for c in STEADY if c not in names]
        expected += [(e["path"], i, c, STEADY.get(c, kind), len(t), n) for i, (c, kind, n) in enumerate(columns)]
    assert_same_rows(rows(jobs.staged_extra_columns(spark, folder)), expected)


def test_copies_of_odd_columns(spark):
    """Made-up files: odd names and types, unusable values, names that differ only in case, and no rows."""
    odd = {"a.b`c": ["x", None], "source_path": [1, 2], "pulocationid": ["7", "east"], "more": [[1], None], "AIRPORT_FEE": [[1.0], [2.0]]}
    files = {
        "/odd": as_parquet(odd),
        "/twice": as_parquet({"Note": [1], "note": [2]}),
        "/none": as_parquet({"n": pa.array([], pa.int16())}),
        "/text": b"no file of this kind",
    }
    df = spark.createDataFrame([(p, None, len(c), c) for p, c in files.items()], "path string, modified_at timestamp, length long, content binary")
    work = scratch_dir(spark, "t-copies")
    columns, rejected = staged_copies.stage_copies(spark, df, f"{work}/out", copy_root=f"{work}/copies")
    assert_same_rows(
        rows(columns),
        [
            ("/odd", 0, "a.b`c", "string", 2, 1),
            ("/odd", 1, "source_path", "bigint", 2, 2),
            ("/odd", 2, "PULocationID", "bigint", 2, 1),
            ("/odd", 3, "more", "array<bigint>", 2, 1),
            ("/odd", 4, "airport_fee", "double", 2, 0),
            ("/odd", 5, "DOLocationID", "bigint", 2, 0),
            ("/none", 0, "n", "smallint", 0, 0),
            ("/none", 1, "DOLocationID", "bigint", 0, 0),
            ("/none", 2, "PULocationID", "bigint", 0, 0),
            ("/none", 3, "airport_fee", "double", 0, 0),
        ],
    )
    assert {r.path for r in rejected.collect()} == {"/twice", "/text"}
    copy = staged_copies.read_copy(spark, f"{work}/out", "/odd")
    assert sorted(map(repr, rows(copy))) == sorted(map(repr, [("x", 1, 7, [1], None, None), (None, 2, None, None, None, None)]))
    assert staged_copies.with_steady_columns(copy, []).schema == copy.schema
    assert staged_copies.read_copy(spark, f"{work}/out", "/none").columns == ["n", *STEADY]
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        staged_copies.stage_copies(spark, df, f"{work}/out", copy_root=f"{work}/copies")
