"""The command-line entry point lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import pytest

from tripline.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"daily_totals", "raw_to_daily_report", "stage_directory", "discover_ingest_audit"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_and_refuses_to_overwrite(spark, tables, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_totals", tables("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("year", "month", "day").distinct().count()
    with pytest.raises(Exception, match="already exists"):
        main(["daily_totals", tables("sf0.001"), out])
    assert main(["daily_totals", tables("sf0.001"), out, "--mode", "overwrite"]) == 0


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere"])
