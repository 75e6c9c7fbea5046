"""Footer audits and staging against PyArrow brute force over each landed entry."""

from __future__ import annotations

import random

import pytest

from tests.bruteforce import footer, raw_entries, staged_rows
from tests.helpers import assert_matches_sql, assert_same_rows
from tripline import jobs
from tripline.operators import audit, reports
from tripline.operators.conform import AmbiguousColumnError, conform_schema
from tripline.plans import staging
from tripline.session import scratch_dir
from tripline.sources import landed
from tripline.trips import TRIP_SCHEMA, staged_schema

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", SETS + ["sf0.1"])
def test_footer_profile_matches_pyarrow(spark, tables, table_set):
    folder = tables(table_set)
    expected = []
    for e in raw_entries(folder):
        m = footer(e["content"])
        name = e["path"].rsplit("/", 1)[-1]
        if m is None:
            expected.append((e["path"], name, False, None, None, None, None))
        else:
            expected.append((e["path"], name, True, m.num_rows, m.num_columns, m.num_row_groups, m.created_by))
    got = jobs.parquet_footer_profile(spark, folder).select(
        "path", "file_name", "ok", "num_rows", "num_columns", "num_row_groups", "created_by"
    )
    assert_same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("table_set", SETS)
def test_leaf_schema_and_field_sets(spark, tables, table_set):
    folder = tables(table_set)
    per_file = {}
    for e in raw_entries(folder):
        m = footer(e["content"])
        if m is not None:
            per_file[e["path"]] = {(m.schema.column(i).path, m.schema.column(i).physical_type) for i in range(m.num_columns)}
    leaves = jobs.parquet_leaf_schema(spark, folder).collect()
    assert {(r.path, r.field_path, r.physical_type) for r in leaves} == {
        (p, f, t) for p, fields in per_file.items() for f, t in fields
    }
    union = set().union(*per_file.values())
    common = set.intersection(*per_file.values())
    all_rows = jobs.schema_all_fields(spark, folder).collect()
    assert {(r.field_path, r.physical_type) for r in all_rows} == union
    assert all(r.total_files == len(per_file) for r in all_rows)
    assert {(r.field_path, r.physical_type) for r in jobs.schema_common_fields(spark, folder).collect()} == common
    assert {(r.field_path, r.physical_type) for r in jobs.schema_drift_fields(spark, folder).collect()} == union - common


def test_field_sets_do_not_depend_on_entry_order(spark, tables):
    files = spark.read.parquet(tables("sf0.01") + "/raw_files.parquet")
    rows = files.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, files.schema).repartition(3)
    a = audit.schema_drift_fields(landed.parquet_footer_profile(files)).collect()
    b = audit.schema_drift_fields(landed.parquet_footer_profile(shuffled)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("table_set", SETS)
def test_corrupt_and_readable_split_all_entries(spark, tables, table_set):
    folder = tables(table_set)
    corrupt = {r.path for r in jobs.corrupt_files(spark, folder).collect()}
    expected = {e["path"] for e in raw_entries(folder) if footer(e["content"]) is None}
    assert corrupt == expected


@pytest.mark.parametrize("table_set", SETS)
def test_inventory_and_identical_files_match_sql(spark, tables, table_set):
    folder = tables(table_set)
    assert_matches_sql(jobs.file_inventory(spark, folder), audit.FILE_INVENTORY_SQL, folder)
    assert_matches_sql(jobs.identical_raw_files(spark, folder), audit.IDENTICAL_RAW_FILES_SQL, folder)


def test_damaged_entries_in_a_made_up_folder(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    good = tmp_path / "good.parquet"
    pq.write_table(pa.table({"a": [1, 2, 3]}), good)
    empty_rows = tmp_path / "no_rows.parquet"
    pq.write_table(pa.table({"a": pa.array([], pa.int64())}), empty_rows)
    data = good.read_bytes()
    # Made-up damaged entries: empty, an error page, a truncated copy and plain text.
    entries = [
        ("file:///l/good.parquet", data),
        ("file:///l/no_rows.parquet", empty_rows.read_bytes()),
        ("file:///l/empty.parquet", b""),
        ("file:///l/error.parquet", b"<html>403</html>"),
        ("file:///l/truncated.parquet", data[: len(data) // 2]),
        ("file:///l/notes.txt", b"plain text"),
        ("file:///l/bad_footer.parquet", b"PAR1" + b"\x00" * 20 + b"\x10\x00\x00\x00PAR1"),
    ]
    import datetime as dt

    files = spark.createDataFrame(
        [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in entries],
        "path string, modified_at timestamp_ntz, length long, content binary",
    )
    got = {r.path: r for r in landed.parquet_footer_profile(files).collect()}
    assert got["file:///l/good.parquet"].ok and got["file:///l/good.parquet"].num_rows == 3
    assert got["file:///l/no_rows.parquet"].ok and got["file:///l/no_rows.parquet"].num_rows == 0
    for bad in ["empty.parquet", "error.parquet", "truncated.parquet", "notes.txt", "bad_footer.parquet"]:
        row = got[f"file:///l/{bad}"]
        assert not row.ok and row.num_rows is None and row.footer_bytes is None


@pytest.mark.parametrize("table_set", SETS)
def test_stage_directory_matches_pyarrow(spark, tables, table_set):
    folder = tables(table_set)
    got = jobs.stage_directory(spark, folder)
    assert got.schema == staged_schema()
    assert_same_rows([tuple(r) for r in got.collect()], staged_rows(folder))


@pytest.mark.parametrize("table_set", SETS)
def test_raw_to_daily_report_matches_report_of_brute_force_rows(spark, tables, table_set):
    folder = tables(table_set)
    expected = reports.daily_totals(spark.createDataFrame(staged_rows(folder), staged_schema()))
    got = jobs.raw_to_daily_report(spark, folder)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], ordered=True)


def test_unreadable_entry_raises_unless_skipped(spark, tables):
    files = spark.read.parquet(tables("sf0.01") + "/raw_files.parquet")
    work = scratch_dir(spark, "t-unreadable")
    with pytest.raises(staging.UnreadableEntriesError):
        staging.stage_directory(spark, files, f"{work}/staged", copy_root=f"{work}/landed")


def test_stage_file_existing_target_and_bad_entry(spark, tables):
    folder = tables("sf0.01")
    files = spark.read.parquet(folder + "/raw_files.parquet")
    path = "file:///data/landing/crawl-000-000/fhvhv_tripdata_2021-06.parquet"
    work = scratch_dir(spark, "t-stage-file")
    staged = staging.stage_file(spark, files, path, f"{work}/staged", copy_root=f"{work}/landed")
    assert_same_rows([tuple(r) for r in staged.collect()], [r for r in staged_rows(folder) if r[0] == path])
    with pytest.raises(Exception, match="already exists"):
        staging.stage_file(spark, files, path, f"{work}/staged", copy_root=f"{work}/landed")
    bad = "file:///data/landing/crawl-000-000/notes-3.txt"
    with pytest.raises(staging.UnreadableEntriesError):
        staging.stage_file(spark, files, bad, f"{work}/bad", copy_root=f"{work}/landed")
    import os

    assert not os.path.exists(f"{work}/bad".replace("file:", ""))


def test_conform_is_idempotent_and_matches_case(spark):
    df = spark.createDataFrame(
        [(1, None, 2, "Y"), (None, 7, None, None)], "PULocationID int, Airport_fee int, DOLocationID int, extra string"
    )
    once = conform_schema(df, TRIP_SCHEMA)
    twice = conform_schema(once, TRIP_SCHEMA)
    assert once.schema == twice.schema
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.schema["airport_fee"].dataType.simpleString() == "double"
    assert once.columns[:4] == ["PULocationID", "airport_fee", "DOLocationID", "extra"]
    assert [r.airport_fee for r in once.orderBy("DOLocationID").collect()] == [7.0, None]
    ambiguous = spark.createDataFrame([(1.0, 2.0)], "airport_fee double, Airport_fee double")
    with pytest.raises(AmbiguousColumnError):
        conform_schema(ambiguous, TRIP_SCHEMA)


def test_try_cast_turns_bad_values_into_null(spark):
    df = spark.createDataFrame([(" 12 ",), ("abc",), ("12.7",)], "PULocationID string")
    got = [r.PULocationID for r in conform_schema(df, TRIP_SCHEMA).collect()]
    assert got == [12, None, None]


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1"])
def test_one_scan_per_footer_schema(spark, tables, table_set):
    folder = tables(table_set)
    files = spark.read.parquet(folder + "/raw_files.parquet")
    profile = landed.parquet_footer_profile(files)
    plan = staging.plan_inputs(files, profile, copy_root=None, skip_unreadable=True)
    schemas = set()
    for e in raw_entries(folder):
        m = footer(e["content"])
        if m is not None:
            s = m.schema
            schemas.add(tuple((s.column(i).path, s.column(i).physical_type, str(s.column(i).logical_type)) for i in range(len(s))))
    assert len(plan.groups) == len(schemas)
    assert sum(len(paths) for _, paths in plan.groups) == sum(1 for e in raw_entries(folder) if footer(e["content"]))


def test_profile_from_storage_equals_profile_from_content(spark, tables, tmp_path):
    import os

    entries = raw_entries(tables("sf0.1"))
    for i, e in enumerate(entries):
        # Names keep a space and an encoded-looking one to exercise path decoding.
        (tmp_path / f"e {i}%20_{e['path'].rsplit('/', 1)[-1]}").write_bytes(e["content"])
    with_bytes = landed.binary_file_listing(spark, str(tmp_path))
    without = landed.binary_file_listing(spark, str(tmp_path), with_content=False)
    cols = ["file_name", "ok", "num_rows", "num_columns", "num_row_groups", "footer_bytes", "schema_key"]
    a = sorted(tuple(r) for r in landed.parquet_footer_profile(with_bytes).select(*cols).collect())
    b = sorted(tuple(r) for r in landed.parquet_footer_profile(without).select(*cols).collect())
    assert [r[0] for r in a] == sorted(os.listdir(tmp_path))
    assert sum(r[1] for r in a) == sum(footer(e["content"]) is not None for e in entries)
    assert a == b


@pytest.mark.parametrize("table_set", SETS)
def test_staging_scan_groups_and_staged_location_stats(spark, tables, table_set):
    folder = tables(table_set)
    groups = {}
    for e in raw_entries(folder):
        m = footer(e["content"])
        if m is not None:
            cols = tuple(f"{m.schema.column(i).path}:{m.schema.column(i).physical_type}" for i in range(m.num_columns))
            logical = tuple(str(m.schema.column(i).logical_type) for i in range(m.num_columns))
            g = groups.setdefault((cols, logical), [0, 0, []])
            g[0] += 1
            g[1] += m.num_rows
            g[2].append(e["path"])
    got = sorted((tuple(r.columns), r.n_files, r.n_rows, r.first_path) for r in jobs.staging_scan_groups(spark, folder).collect())
    assert got == sorted((k[0], v[0], v[1], min(v[2])) for k, v in groups.items())
    expected = reports.location_stats(spark.createDataFrame(staged_rows(folder), staged_schema()), "PULocationID")
    assert_same_rows(
        [tuple(r) for r in jobs.staged_location_stats(spark, folder).collect()], [tuple(r) for r in expected.collect()]
    )


def test_stage_in_place_from_listing_without_bytes(spark, tables, tmp_path):
    folder = tables("sf0.01")
    landing = tmp_path / "landing"
    for e in raw_entries(folder):
        # Keep the crawl folder and name; a space in the folder exercises path encoding.
        rel = e["path"].split("/data/landing/", 1)[1].replace("crawl-", "crawl +")
        (landing / rel).parent.mkdir(parents=True, exist_ok=True)
        (landing / rel).write_bytes(e["content"])
    listing = landed.binary_file_listing(spark, str(landing), with_content=False, recursive=True)
    assert "content" not in listing.columns
    assert listing.count() == len(raw_entries(folder))
    staged, skipped = staging.stage_directory(spark, listing, str(tmp_path / "staged"), skip_unreadable=True)
    paths = {r.path for r in listing.collect()}
    got = staged.collect()
    assert {r.source_path for r in got} <= paths
    expected = [r[1:] for r in staged_rows(folder)]
    assert_same_rows([tuple(r)[1:] for r in got], expected)
    bad = {r.path.rsplit("/", 1)[-1] for r in skipped.collect()}
    assert bad == {e["path"].rsplit("/", 1)[-1] for e in raw_entries(folder) if footer(e["content"]) is None}


def test_damaged_pages_pass_the_footer_check_but_fail_reconciliation(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripline.operators.audit import row_count_reconciliation

    path = tmp_path / "x.parquet"
    pq.write_table(pa.table({"a": list(range(5000)), "b": [f"v{i}" * 20 for i in range(5000)]}), path, compression="snappy")
    data = bytearray(path.read_bytes())
    # Made-up damage: overwrite bytes inside the first data page, leaving the footer intact.
    for i in range(100, 400):
        data[i] = 0xFF
    files = spark.createDataFrame(
        [("file:///l/x.parquet", dt.datetime(2025, 1, 1), len(data), data)],
        "path string, modified_at timestamp_ntz, length long, content binary",
    )
    profile = landed.parquet_footer_profile(files)
    assert profile.first().ok
    rec = row_count_reconciliation(profile, landed.decoded_row_counts(files)).first()
    assert rec.footer_rows == 5000 and rec.decoded_rows is None and rec.equal is False


def test_verify_pages_skips_entries_with_damaged_pages(spark, tables, tmp_path):
    import datetime as dt

    folder = tables("sf0.01")
    entries = [e for e in raw_entries(folder) if footer(e["content"]) is not None and footer(e["content"]).num_rows > 0]
    victim = entries[0]
    data = bytearray(victim["content"])
    # Made-up damage inside the first data pages of one entry; its footer stays intact.
    for i in range(60, 600):
        data[i] = 0xFF
    rows = [(e["path"], dt.datetime(2025, 1, 1), e["length"], bytearray(e["content"])) for e in entries[1:]]
    rows.append((victim["path"], dt.datetime(2025, 1, 1), len(data), data))
    files = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary")
    work = str(tmp_path)
    with pytest.raises(staging.UnreadableEntriesError):
        staging.stage_directory(spark, files, f"{work}/a", copy_root=f"{work}/landed", verify_pages=True)
    staged, skipped = staging.stage_directory(
        spark, files, f"{work}/b", copy_root=f"{work}/landed", verify_pages=True, skip_unreadable=True
    )
    assert [r.path for r in skipped.collect()] == [victim["path"]]
    kept = {e["path"] for e in entries[1:]}
    assert_same_rows([tuple(r) for r in staged.collect()], [r for r in staged_rows(folder) if r[0] in kept])


def test_resumed_staging_follows_changed_and_vanished_entries(spark, tables, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tables("sf0.01")
    entries = [e for e in raw_entries(folder) if footer(e["content"]) is not None and footer(e["content"]).num_rows > 0][:4]
    changed, gone = entries[0], entries[1]

    def table(contents):
        rows = [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in contents.items()]
        return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary")

    first = {e["path"]: e["content"] for e in entries}
    target, copies = f"{tmp_path}/staged", f"{tmp_path}/landed"
    staging.stage_directory(spark, table(first), target, copy_root=copies)
    # The first entry lands again with as many rows, but other values; the second is no longer there.
    old = pq.read_table(pa.BufferReader(changed["content"]))
    out = pa.BufferOutputStream()
    name = next(c for c in old.column_names if c == "PULocationID")
    pq.write_table(old.set_column(old.column_names.index(name), name, pa.array([7] * len(old), old.schema.field(name).type)), out)
    second = first | {changed["path"]: out.getvalue().to_pybytes()}
    del second[gone["path"]]
    for _ in range(2):
        got = staging.resume_staging(spark, table(second), target, copy_root=copies)
        whole, _ = staging.stage_directory(spark, table(second), f"{tmp_path}/whole", copy_root=copies, mode="overwrite")
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in whole.collect()])
        assert {r.PULocationID for r in got.where(got.source_path == changed["path"]).collect()} == {7}


def test_report_on_a_real_landing_folder(spark, tables, tmp_path):
    folder = tables("sf0.01")
    for e in raw_entries(folder):
        target = tmp_path / "landing" / e["path"].split("/data/landing/", 1)[1]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(e["content"])
    got = jobs.landing_folder_report(spark, str(tmp_path / "landing"), str(tmp_path / "work"))
    expected = jobs.raw_to_daily_report(spark, folder)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], ordered=True)
    skipped = spark.read.parquet(str(tmp_path / "work" / "skipped")).count()
    assert skipped == sum(footer(e["content"]) is None for e in raw_entries(folder))


def test_staging_leaves_no_copies_and_gathers_no_paths(spark, tables, tmp_path):
    files = spark.read.parquet(f"{tables('sf0.001')}/raw_files.parquet")
    staged, _ = staging.stage_directory(spark, files, f"{tmp_path}/staged", copy_root=f"{tmp_path}/copies", skip_unreadable=True)
    assert staged.count() > 0 and list((tmp_path / "copies").iterdir()) == []
    plan = staging.plan_inputs(files, landed.parquet_footer_profile(files), f"{tmp_path}/copies", skip_unreadable=True)
    assert plan.groups and all(paths == [f"{plan.copies}/{key}"] for key, paths in plan.groups)
