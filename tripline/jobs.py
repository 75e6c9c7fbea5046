"""Ready-to-run jobs over a folder of the standard tables.

Each job takes the SparkSession and the folder holding ``trip_records.parquet``,
``raw_files.parquet``, ``catalogue_pages.parquet``, ``transfer_log.parquet``,
``zones.parquet`` and ``bases.parquet``, and returns the result DataFrame. Jobs
whose purpose includes writing output write it under a fresh folder below the
session's ``spark.checkpoint.dir`` and return the table read back from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import audit, crawl, links, lookups, model, quality, reports, sketches, transfers
from tripline.plans import analysis, discovery, releases, report_upsert, republished, staged_copies, staging
from tripline.session import scratch_dir
from tripline.sources import landed
from tripline.sources.tables import read_table, write_parquet
from tripline.trips import TRIP_COLUMNS

# Landing and staging roots of the standard layout.
LANDING_ROOT = "file:///data/landing"
STAGING_ROOT = "file:///data/staging"
# Folder new downloads are planned into.
NEXT_LANDING_FOLDER = "/data/landing/next"
# Months of the high-volume trip series.
SERIES_FIRST_MONTH = "2021-01"
SERIES_LAST_MONTH = "2024-12"


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zones")


# Trip reports


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily report over all trip rows, sorted by day."""
    return reports.daily_totals(_trips(spark, root))


def saved_daily_totals(spark: SparkSession, root: str, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Daily report written as Parquet (an existing target is an error unless ``mode='overwrite'``), read back sorted."""
    target = target or scratch_dir(spark, "daily-totals")
    write_parquet(reports.daily_totals(_trips(spark, root)).coalesce(1), target, mode=mode)
    return reports.sort_by_date(spark.read.parquet(target))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report: the daily report's count and totals per pickup year and month."""
    return reports.monthly_totals(_trips(spark, root))


def location_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone: trip count and mean trip time and distance."""
    return reports.location_stats(_trips(spark, root), "PULocationID")


def dropoff_location_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per drop-off zone: trip count and mean trip time and distance."""
    return reports.location_stats(_trips(spark, root), "DOLocationID")


def daily_totals_by_licensee(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fares, driver pay and tips per licensee and pickup date."""
    return reports.daily_totals_by_licensee(_trips(spark, root))


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean request-to-pickup wait by weekday and hour of pickup."""
    return reports.hourly_demand(_trips(spark, root))


def airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup date, the share of trips with a recorded airport fee that were charged it."""
    return reports.airport_trip_share(_trips(spark, root))


def licensee_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each licensee's share of the month's trips."""
    return reports.licensee_monthly_share(_trips(spark, root))


def driver_pay_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Driver pay as a fraction of passenger fare per licensee and pickup month."""
    return reports.driver_pay_ratio(_trips(spark, root))


def zone_speed_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average travel speed per pickup zone."""
    return reports.zone_speed_stats(_trips(spark, root))


def pickup_wait_stats(spark: SparkSession, root: str) -> DataFrame:
    """Request-to-pickup wait per licensee: mean, greatest, share with an on-scene time."""
    return reports.pickup_wait_stats(_trips(spark, root))


def shared_ride_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Shared-ride requests, matches and match rate per licensee and pickup month."""
    return reports.shared_ride_match_rate(_trips(spark, root))


def wav_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Wheelchair-accessible requests and how many were met, per licensee and pickup month."""
    return reports.wav_fulfilment(_trips(spark, root))


def congestion_totals(spark: SparkSession, root: str) -> DataFrame:
    """Congestion surcharge collected per pickup date."""
    return reports.congestion_totals(_trips(spark, root))


def busiest_day_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The busiest pickup days of each month, ties kept."""
    return reports.busiest_day_per_month(_trips(spark, root))


def rolling_weekly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup date: trips that day and over the seven days ending that day."""
    return reports.rolling_weekly_trips(_trips(spark, root))


def trip_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trips per one-mile distance bucket, with long, negative and missing buckets."""
    return reports.trip_distance_histogram(_trips(spark, root))


def od_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean distance and time per pickup and drop-off zone pair."""
    return reports.od_pair_counts(_trips(spark, root))


def top_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 busiest pickup and drop-off zone pairs."""
    return reports.top_od_pairs(_trips(spark, root))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL counts of every trip column per monthly source file."""
    return reports.column_completeness(_trips(spark, root), TRIP_COLUMNS)


# Zone and base lookups


def zone_daily_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fares per pickup borough and pickup date."""
    return lookups.zone_daily_pickups(_trips(spark, root), _zones(spark, root))


def borough_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean distance and time between pickup and drop-off boroughs."""
    return lookups.borough_flows(_trips(spark, root), _zones(spark, root))


def tip_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Tips over fares and the share of tipped trips per pickup borough."""
    return lookups.tip_rate_by_borough(_trips(spark, root), _zones(spark, root))


def unknown_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per source file, trips with a missing or unknown pickup or drop-off zone."""
    return lookups.unknown_zone_trips(_trips(spark, root), _zones(spark, root))


def base_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trips per dispatching base with its name and licensee, and licence mismatches."""
    return lookups.base_activity(_trips(spark, root), read_table(spark, root, "bases"))


# Data quality


def duplicate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows delivered more than once, with their number of copies."""
    return quality.duplicate_trips(_trips(spark, root))


def dedupe_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deduplicated trip table, written as Parquet and read back."""
    target = target or scratch_dir(spark, "deduped-trips")
    write_parquet(quality.dedupe_trips(_trips(spark, root)), target)
    return spark.read.parquet(target)


def trip_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate every trip row; write clean and quarantined rows in one pass, then per-rule counts.

    Returns the quarantine. Rule counts are computed from the quarantine
    partition alone (clean rows fail no rule), so the trips are read once.
    """
    target = target or scratch_dir(spark, "trip-validation")
    quality.write_validated(quality.validate_trips(_trips(spark, root), _zones(spark, root)), f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    quarantined = rows.where(F.col("quarantined").cast("string") == "true").drop("quarantined")
    write_parquet(quality.rule_counts(quarantined).coalesce(1), f"{target}/rule_counts")
    return quarantined


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows whose pickup falls outside the month of their source file."""
    return quality.late_records(_trips(spark, root))


def file_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows, missing pickups, pickups outside its month, pickup range."""
    return quality.file_month_coverage(_trips(spark, root))


def negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per source file, rows carrying negative money amounts."""
    return quality.negative_amounts(_trips(spark, root))


# Landed files


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_files")


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return landed.parquet_footer_profile(_files(spark, root))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed entry with its file name, size and time."""
    return landed.file_inventory(_files(spark, root))


def parquet_footer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Footer of every landed entry: readable or not, rows, columns, row groups."""
    return _profile(spark, root).select(
        "path", "file_name", "ok", "num_rows", "num_columns", "num_row_groups", "created_by", "footer_bytes"
    )


def parquet_leaf_schema(spark: SparkSession, root: str) -> DataFrame:
    """Leaf columns and physical types of each readable landed file."""
    return audit.parquet_leaf_schema(_profile(spark, root))


def corrupt_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed entries that do not open as Parquet."""
    return audit.corrupt_files(_profile(spark, root))


def schema_all_fields(spark: SparkSession, root: str) -> DataFrame:
    """All (column, physical type) pairs across readable landed files, with file counts."""
    return audit.schema_all_fields(_profile(spark, root))


def schema_common_fields(spark: SparkSession, root: str) -> DataFrame:
    """Columns with the same physical type in every readable landed file."""
    return audit.schema_common_fields(_profile(spark, root))


def schema_drift_fields(spark: SparkSession, root: str) -> DataFrame:
    """Columns missing from, or typed differently in, some readable landed files."""
    return audit.schema_drift_fields(_profile(spark, root))


def column_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per column name ignoring case: spellings, physical types and files lacking it."""
    return audit.column_drift_summary(_profile(spark, root))


def miscased_columns(spark: SparkSession, root: str) -> DataFrame:
    """Stored column names that match a trip column only when case is ignored."""
    return audit.miscased_columns(spark, _profile(spark, root), TRIP_COLUMNS)


def schema_drift_timeline(spark: SparkSession, root: str) -> DataFrame:
    """First and last data month of the landed files carrying each column and type."""
    return audit.schema_drift_timeline(_profile(spark, root))


def raw_zone_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per data month: readable landed files, declared rows and distinct sizes."""
    return audit.raw_zone_month_rows(_profile(spark, root))


def identical_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Groups of landed entries with byte-identical content."""
    return audit.identical_raw_files(_files(spark, root))


def staging_path_map(spark: SparkSession, root: str) -> DataFrame:
    """Staging location of each readable landed entry under the standard roots."""
    return audit.staging_path_map(_profile(spark, root), LANDING_ROOT, STAGING_ROOT)


def staging_scan_groups(spark: SparkSession, root: str) -> DataFrame:
    """The scans staging will run: one per footer schema, with its files and rows."""
    return audit.staging_scan_groups(_profile(spark, root))


def row_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Footer row count beside the rows actually decoded, per readable landed file."""
    files = _files(spark, root)
    decoded = landed.decoded_row_counts(files.where(landed.framed_as_parquet("content")))
    return audit.row_count_reconciliation(landed.parquet_footer_profile(files), decoded)


# Staging and the main job


def stage_directory(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stage every readable landed entry; unreadable ones are skipped and written to ``skipped``."""
    work = work or scratch_dir(spark, "stage-directory")
    staged, skipped = staging.stage_directory(
        spark, _files(spark, root), f"{work}/staged", copy_root=f"{work}/landed", skip_unreadable=True
    )
    write_parquet(skipped, f"{work}/skipped")
    return staged


def stage_file(spark: SparkSession, root: str, path: str | None = None, work: str | None = None) -> DataFrame:
    """Stage one landed entry (by default the first readable one by path) to its own target."""
    work = work or scratch_dir(spark, "stage-file")
    files = _files(spark, root)
    if path is None:
        ok = landed.parquet_footer_profile(files).where("ok").agg({"path": "min"}).first()
        path = ok[0]
    return staging.stage_file(spark, files, path, f"{work}/staged", copy_root=f"{work}/landed")


def staged_location_stats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-pickup-zone statistics over the table staged from the landed files."""
    work = work or scratch_dir(spark, "staged-location-stats")
    staged, _ = staging.stage_directory(
        spark, _files(spark, root), f"{work}/staged", copy_root=f"{work}/landed", skip_unreadable=True
    )
    return reports.location_stats(staged, "PULocationID")


def raw_to_daily_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Main job: stage every readable landed file, reread the staged table, write and return the daily report."""
    work = work or scratch_dir(spark, "raw-to-daily-report")
    staged, skipped = staging.stage_directory(
        spark, _files(spark, root), f"{work}/staged", copy_root=f"{work}/landed", skip_unreadable=True
    )
    return _saved_report(spark, skipped, work)


def landing_folder_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The same main job for real files: ``root`` is the landing folder, whose files are read in place."""
    work = work or scratch_dir(spark, "landing-folder-report")
    files = landed.binary_file_listing(spark, root, with_content=False, recursive=True)
    _, skipped = staging.stage_directory(spark, files, f"{work}/staged", skip_unreadable=True)
    return _saved_report(spark, skipped, work)


def _saved_report(spark: SparkSession, skipped: DataFrame, work: str) -> DataFrame:
    write_parquet(skipped, f"{work}/skipped")
    write_parquet(reports.daily_totals(staging.read_staged(spark, f"{work}/staged")).coalesce(1), f"{work}/daily_totals")
    return reports.sort_by_date(spark.read.parquet(f"{work}/daily_totals"))


# Catalogue pages and links


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalogue_pages")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transfer_log")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every hyperlink target on the catalogue pages, in document order."""
    return links.extract_links(_pages(spark, root))


def dataset_links(spark: SparkSession, root: str) -> DataFrame:
    """Links to high-volume trip Parquet files, stripped of surrounding white space."""
    return links.dataset_links(links.extract_links(_pages(spark, root)))


def dataset_link_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Dataset families, months and formats published, with link and page counts."""
    return links.dataset_link_catalogue(links.extract_links(_pages(spark, root)))


def landing_plan(spark: SparkSession, root: str, landing_folder: str = NEXT_LANDING_FOLDER) -> DataFrame:
    """Download manifest: a target path per distinct dataset link, unsafe names rejected."""
    return links.landing_plan(links.dataset_links(links.extract_links(_pages(spark, root))), landing_folder)


def failed_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Failed catalogue fetches and whether a later fetch of the address succeeded."""
    return crawl.failed_page_fetches(_pages(spark, root))


def latest_page_fetches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest fetch per url, kept as the current page table (written, replacing any older copy)."""
    target = target or scratch_dir(spark, "current-pages")
    write_parquet(crawl.latest_page_fetches(_pages(spark, root)), target, mode="overwrite")
    return spark.read.parquet(target)


def reachable_catalogue_pages(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue addresses reachable from the crawl roots, with their link depth."""
    return crawl.reachable_pages(_pages(spark, root))


def monthly_landing_status(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the series: links, successful downloads, readable copies."""
    return discovery.monthly_landing_status(
        spark, _pages(spark, root), _log(spark, root), _files(spark, root), SERIES_FIRST_MONTH, SERIES_LAST_MONTH
    )


def inventory_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row of crawl-wide counts: pages, links, targets, entries, readable, corrupt."""
    return discovery.inventory_counts(_pages(spark, root), _log(spark, root), _files(spark, root))


def discover_ingest_audit(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Discovery job: links, manifest, transfer status, failures, footer profile and corrupt list are
    written under ``work``; the field comparison of the landed files is returned.

    Links that did not land are reported in ``failures`` rather than raised, so
    the audit of what did land is still produced.
    """
    work = work or scratch_dir(spark, "discover-ingest-audit")
    result = discovery.discover_ingest_audit(
        _pages(spark, root), _log(spark, root), _files(spark, root), NEXT_LANDING_FOLDER, fail_on_transfer_error=False
    )
    write_parquet(result.links, f"{work}/links")
    write_parquet(result.manifest, f"{work}/manifest")
    write_parquet(result.transfer_status, f"{work}/transfer_status")
    write_parquet(result.failures, f"{work}/failures")
    write_parquet(result.profile.drop("fields"), f"{work}/footer_profile")
    write_parquet(result.corrupt, f"{work}/corrupt")
    write_parquet(result.fields, f"{work}/fields")
    return spark.read.parquet(f"{work}/fields")


def land_and_audit(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Discovery job with real downloads: land every dataset file the catalogue links to below ``work``
    and return the field comparison. Fails at the end if any link did not land.
    """
    work = work or scratch_dir(spark, "land-and-audit")
    return discovery.fetch_and_audit(spark, _pages(spark, root), f"{work}/landed", work).fields


# Transfer log


def ingest_failures(spark: SparkSession, root: str) -> DataFrame:
    """Download attempts that failed or were cut off by a stop."""
    return transfers.ingest_failures(_log(spark, root))


def transfer_retries(spark: SparkSession, root: str) -> DataFrame:
    """Per download target: attempts, failures, time span and final outcome."""
    return transfers.transfer_retries(_log(spark, root))


def resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Download targets whose latest attempt did not succeed, to fetch again."""
    return transfers.resume_list(_log(spark, root))


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each download target's final outcome beside what lies at its landing path."""
    return transfers.landing_reconciliation(_log(spark, root), landed.parquet_footer_profile(_files(spark, root)))


# Approximate reports and the fare model


def approx_trip_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip time per pickup date."""
    return sketches.trip_time_quantiles(_trips(spark, root))


def approx_distinct_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup and drop-off zone pairs per pickup date."""
    return sketches.distinct_od_pairs(_trips(spark, root))


def approx_heavy_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones holding at least 1% of trips, with their counts."""
    return sketches.heavy_pickup_zones(_trips(spark, root))


def approx_active_zones(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup zones per licensee and pickup date."""
    return sketches.active_zones(_trips(spark, root))


def approx_median_fare_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median passenger fare per pickup zone."""
    return sketches.median_fare_by_zone(_trips(spark, root))


def fare_linear_model(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per-licensee fare model, saved as a table and read back."""
    target = target or scratch_dir(spark, "fare-model")
    write_parquet(model.fare_linear_model(_trips(spark, root)).coalesce(1), target)
    return spark.read.parquet(target)


def concurrent_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone and day: the most trips under way at the same time, and when."""
    return reports.concurrent_trips(_trips(spark, root))


def page_at_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Per download attempt: the last catalogue page fetched before it that linked its file."""
    return transfers.page_at_attempt(_log(spark, root), links.page_targets(_pages(spark, root), ["page_id", "fetched_at"]))


def row_groups_for_dates(spark: SparkSession, root: str, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Row groups of landed files that can hold trips of the given pickup days; all of them if no day is given."""
    return landed.row_groups_between(_files(spark, root), first_day, last_day)


def zone_demand_forecast(spark: SparkSession, root: str, first_day: date = date(2024, 10, 1), work: str | None = None) -> DataFrame:
    """Daily pickups per zone for three months, forecast from the weeks before, beside what happened; the model is saved."""
    work = work or scratch_dir(spark, "zone-demand")
    write_parquet(model.weekly_demand(_trips(spark, root), first_day), f"{work}/model")
    return model.with_outcome(model.demand_forecast(spark.read.parquet(f"{work}/model"), first_day), _trips(spark, root))


def analysis_trip_table(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every landed trip once, from the newest copy of each monthly file, with zone and base names."""
    work = work or scratch_dir(spark, "analysis-trips")
    names = _zones(spark, root), read_table(spark, root, "bases")
    trips, left_out = analysis.build_trip_table(spark, _files(spark, root), *names, f"{work}/trips", copy_root=f"{work}/landed")
    write_parquet(left_out, f"{work}/left_out")
    return trips


def _release_downloads(spark: SparkSession, root: str) -> DataFrame:
    return releases.downloads(read_table(spark, root, "release_pages"), read_table(spark, root, "source_files"))


def fetch_and_audit(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Find trip files on the release pages, download each into a new landing folder and audit what landed."""
    work = work or scratch_dir(spark, "fetch-and-audit")
    found = _release_downloads(spark, root)
    releases.land(found, f"{work}/landed")
    report = releases.audited(spark, found, f"{work}/landed")
    write_parquet(report, f"{work}/report")
    profile = landed.parquet_footer_profile(landed.binary_file_listing(spark, f"{work}/landed", with_content=False))
    write_parquet(audit.corrupt_files(profile), f"{work}/corrupt_files")
    write_parquet(audit.schema_drift_fields(profile), f"{work}/drifting_columns")
    return spark.read.parquet(f"{work}/report")


def release_to_daily_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Find trip files on the release pages, download and check them, stage their rows and save the daily report."""
    work = work or scratch_dir(spark, "release-report")
    found = _release_downloads(spark, root)
    write_parquet(found.where("outcome <> 'landed'").drop("content"), f"{work}/not_landed")
    _, skipped = staging.stage_directory(
        spark, releases.as_file_table(found), f"{work}/staged", copy_root=f"{work}/landed", skip_unreadable=True, verify_pages=True
    )
    return _saved_report(spark, skipped, work)


def _served(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_files")


def refetch_failed(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Fetch every target again whose latest attempt failed; files go to ``landed``, log lines to ``transfer_log`` below ``work``."""
    work = work or scratch_dir(spark, "refetch-failed")
    return republished.refetch_failed(_log(spark, root), _served(spark, root), f"{work}/landed", f"{work}/transfer_log")


def republished_trip_changes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Trips withdrawn, added or corrected by the publisher since each file was landed; ``not_compared`` says what was left out."""
    work = work or scratch_dir(spark, "republished-changes")
    tables = _files(spark, root), _log(spark, root), _served(spark, root)
    changes, left_out = republished.republished_trip_changes(spark, *tables, f"{work}/changes", f"{work}/copies")
    write_parquet(left_out, f"{work}/not_compared")
    return changes


def refresh_republished_files(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stage and report the landed files, then bring both up to date with what the publisher serves now.

    With a ``work`` folder of an earlier run, its staged table and report are brought up to date.
    """
    work = work or scratch_dir(spark, "refresh-republished")
    files, staged, report = _files(spark, root), f"{work}/staged", f"{work}/daily_totals"
    if not republished.refreshed_before(spark, report):
        trips, skipped = staging.stage_directory(
            spark, files, staged, copy_root=f"{work}/copies", skip_unreadable=True, mode="overwrite", verify_pages=True
        )
        write_parquet(skipped, f"{work}/skipped", mode="overwrite")
        report_upsert.write_report(reports.daily_totals(trips), report, mode="overwrite")
    changes = republished.refresh_republished(
        spark, files, _log(spark, root), _served(spark, root), staged, report, f"{work}/landed", f"{work}/copies"
    )
    write_parquet(changes, f"{work}/changes", mode="overwrite")
    return report_upsert.read_report(spark, report)


def staged_extra_columns(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stage each landed file with all its columns, and list what each copy holds; ``rejected`` says what was not staged."""
    work = work or scratch_dir(spark, "staged-copies")
    columns, rejected = staged_copies.stage_copies(spark, _files(spark, root), f"{work}/staged", copy_root=f"{work}/copies")
    write_parquet(rejected, f"{work}/rejected")
    return columns
