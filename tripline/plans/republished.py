"""Keep landed trip files in step with what their publisher serves.

What an address serves comes as a table (url, declared_length, content), as a
download service or an archive of answers provides it. An answer counts only if
it has as many bytes as it declares. Contents stay on the executors throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import transfers
from tripline.operators.reports import daily_totals
from tripline.plans import report_upsert, staging
from tripline.plans.staging import SOURCE_PATH
from tripline.session import bounded_broadcast, checkpointed
from tripline.sources import landed
from tripline.sources.ingest import EXIT_NETWORK, EXIT_OK, EXIT_SERVER
from tripline.sources.storage import open_location, write_whole
from tripline.sources.tables import write_parquet
from tripline.trips import TRIP_COLUMNS

# Months beside the saved report whose trips have changed since it was written; Spark's readers skip this folder.
STALE = "_stale_months"


def complete_answer() -> Column:
    """The answer has as many bytes as it declares, or declares none."""
    return F.coalesce(F.col("declared_length") == F.octet_length("content"), F.lit(True))


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to ``root`` + ``dest_path``, replacing any file there; adds the written ``file``, drops the content.

    A file appears under its name only when it is complete, so neither a
    failed task nor a stop leaves a part of one, and nothing is appended.
    """
    kept = files.drop("content")
    columns = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_location(root.rstrip("/"))
        for batch in batches:
            names = ["/" + p.lstrip("/") for p in batch.column("dest_path").to_pylist()]
            for name, content in zip(names, batch.column("content")):
                write_whole(filesystem, base + name, [content.as_buffer()])
            whole = pa.array([root.rstrip("/") + name for name in names], pa.string())
            yield batch.select(columns).append_column("file", whole)

    schema = kept.withColumn("file", F.lit("")).schema
    return checkpointed(files.select(*columns, "content").mapInArrow(run, schema))


def refetch_failed(log: DataFrame, served: DataFrame, landing_root: str, log_path: str) -> DataFrame:
    """Fetch every target again whose latest attempt failed or was stopped, and append the new attempts to ``log_path``.

    Returns per target its last earlier attempt, the new exit code (8: address
    unknown, 4: incomplete answer), all its attempts so far, and the size and
    readability of the file that a successful attempt has landed. New attempt
    ids are above all earlier ones and start no earlier than the target's last
    attempt, so that with the extended log only what failed here is fetched again.
    """
    todo = transfers.resume_list(log).select("url", "dest_path", "last_attempt_id", (F.col("n_attempts") + 1).alias("n_attempts"))
    before = log.groupBy(*transfers.TARGET).agg(F.max("started_at").alias("_before"))
    todo = todo.join(before, transfers.TARGET)
    answers = served.join(bounded_broadcast(todo.select("url").distinct()), "url", "left_semi")
    code = F.when(F.col("content").isNull(), EXIT_SERVER).when(complete_answer(), EXIT_OK).otherwise(EXIT_NETWORK)
    tried = todo.join(answers, "url", "left").withColumn("exit_code", code)
    done = checkpointed(tried.drop("content", "declared_length"))
    written = write_files(tried.where(F.col("exit_code") == EXIT_OK).select("url", "dest_path", "content"), landing_root)

    newest = log.agg(F.coalesce(F.max("attempt_id"), F.lit(0)).alias("_newest"))
    now = F.greatest(F.current_timestamp().cast(log.schema["started_at"].dataType), "_before")
    line = {
        "attempt_id": F.col("_newest") + 1 + F.monotonically_increasing_id(),
        "started_at": now,
        "finished_at": now,
        "stderr": F.when(F.col("exit_code") == EXIT_SERVER, "address unknown").when(F.col("exit_code") == EXIT_NETWORK, "incomplete answer").otherwise(""),
    }
    # one row on the right side
    lines = done.join(F.broadcast(newest)).select(*[line.get(c, F.col(c)).alias(c) for c in ("attempt_id", "url", "dest_path", "started_at", "finished_at", "exit_code", "stderr")])
    write_parquet(lines, log_path, mode="append")

    listing = written.select(F.col("file").alias("path"), F.lit(None).cast("long").alias("length"), F.lit(None).cast("timestamp").alias("modified_at"))
    readable = landed.parquet_footer_profile(listing.distinct()).select(F.col("path").alias("file"), F.col("ok").alias("readable"))
    sizes = tried.where(F.col("exit_code") == EXIT_OK).select("url", "dest_path", F.octet_length("content").cast("long").alias("length"))
    found = written.join(readable, "file").join(sizes, transfers.TARGET).drop("file")
    return done.join(found, transfers.TARGET, "left").select("url", "dest_path", "last_attempt_id", "exit_code", "n_attempts", "length", "readable")


def current_versions(files: DataFrame, log: DataFrame, served: DataFrame, uri_prefix: str = "file://") -> DataFrame:
    """Per landed entry: what came of asking its address again, and the file that this serves now.

    The address is that of the latest attempt to download to the entry's path.
    ``outcome`` is 'unknown address' (no attempt), 'not served', 'incomplete',
    'same' (byte for byte) or 'new'; only new files come with their ``content``.
    """
    latest = log.groupBy(F.concat(F.lit(uri_prefix), "dest_path").alias("path")).agg(
        F.max(F.struct("started_at", "attempt_id", "url"))["url"].alias("url")
    )
    entries = checkpointed(files.select("path", F.sha2("content", 256).alias("_digest")).join(latest, "path", "left"))
    # entries go to the answers, not the other way round, so that contents aren't shuffled
    answers = served.join(bounded_broadcast(entries), "url").withColumn(
        "outcome", F.when(~complete_answer(), "incomplete").when(F.sha2("content", 256) == F.col("_digest"), "same").otherwise("new")
    )
    answers = answers.select("path", "outcome", F.when(F.col("outcome") == "new", F.col("content")).alias("content"))
    silent = entries.join(served.select("url"), "url", "left_anti").select(
        "path", F.when(F.col("url").isNull(), "unknown address").otherwise("not served").alias("outcome")
    )
    return answers.unionByName(silent, allowMissingColumns=True)


def as_files(versions: DataFrame) -> DataFrame:
    """The new versions as a file table under their entries' paths."""
    length = F.octet_length("content").cast("long").alias("length")
    return versions.where("outcome = 'new'").select("path", F.current_timestamp().alias("modified_at"), length, "content")


def whole_files(files: DataFrame) -> DataFrame:
    """Footer profile of ``files`` in which only those are ``ok`` whose rows can all be read."""
    return checkpointed(staging.mark_damaged_pages(landed.parquet_footer_profile(files), files))


def changed_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips that occur another number of times in ``after``, per source_path: n_landed times before, n_published after.

    A corrected trip gives two rows, the old and the new. The order of rows doesn't matter.
    """
    rows = before.select(SOURCE_PATH, *TRIP_COLUMNS, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(
        after.select(SOURCE_PATH, *TRIP_COLUMNS, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = rows.groupBy(SOURCE_PATH, *TRIP_COLUMNS).agg(F.sum("_old").alias("n_landed"), F.sum("_new").alias("n_published"))
    return counted.where("n_landed <> n_published")


def republished_trip_changes(
    spark: SparkSession, files: DataFrame, log: DataFrame, served: DataFrame, target: str, copy_root: str
) -> tuple[DataFrame, DataFrame]:
    """Compare each landed file with what its address serves now; the changed trips are saved at ``target``.

    Returns them, and the entries that could not be compared, with the reason.
    """
    versions = current_versions(files, log, served)
    outcome = checkpointed(versions.select("path", "outcome"))
    new = as_files(versions)
    old_profile, new_profile = whole_files(files), whole_files(new)
    both = old_profile.where("ok").select("path").join(new_profile.where("ok").select("path"), "path")
    both = bounded_broadcast(checkpointed(both))
    plans = []
    try:
        for side, profile in ((files, old_profile), (new, new_profile)):
            plans.append(staging.plan_inputs(side.join(both, "path", "left_semi"), profile.join(both, "path", "left_semi"), copy_root))
        write_parquet(changed_trips(*(staging.staged_rows(spark, plan) for plan in plans)), target)
    finally:
        for plan in plans:
            plan.remove_copies()
    states = outcome.join(old_profile.select("path", F.col("ok").alias("_old")), "path")
    states = states.join(new_profile.select("path", F.col("ok").alias("_new")), "path", "left")
    reason = F.when(~F.col("_old"), "landed file unreadable").when(~F.col("_new"), "published file unreadable")
    reason = F.coalesce(reason, F.when(~F.col("outcome").isin("same", "new"), F.col("outcome")))
    return spark.read.parquet(target), states.select("path", reason.alias("reason")).where("reason IS NOT NULL")


def refresh_republished(
    spark: SparkSession, files: DataFrame, log: DataFrame, served: DataFrame, staged: str, report: str, landing_root: str, copy_root: str
) -> DataFrame:
    """Replace landed files by what their addresses serve now, and bring the staged table and saved report up to date.

    Only whole files replace others; they are written below ``landing_root``.
    Only entries whose trips changed are staged again, and only the months of
    changed trips are reported anew; partitions left without trips are emptied.
    A second run finds no changes and writes neither. Returns the changed trips.
    """
    held = bounded_broadcast(checkpointed(staging.staged_versions(spark, staged).select("path", "staged_version")))
    new = as_files(current_versions(files, log, served)).join(held, "path")
    new = new.where(~F.sha2("content", 256).eqNullSafe(F.col("staged_version"))).drop("staged_version")
    profile = whole_files(new)
    accepted = profile.where("ok")
    paths = bounded_broadcast(accepted.select("path"))
    new = new.join(paths, "path", "left_semi")
    write_files(new.select(F.regexp_replace("path", "^[a-z0-9]+://", "").alias("dest_path"), "content"), landing_root)
    plan = staging.plan_inputs(new, accepted, copy_root)
    try:
        present = staging.read_staged(spark, staged).join(paths.withColumnRenamed("path", SOURCE_PATH), SOURCE_PATH, "left_semi")
        rows = staging.staged_rows(spark, plan)
        changes = checkpointed(changed_trips(present, rows))
        changed = checkpointed(changes.select(SOURCE_PATH).distinct())
        if not changed.isEmpty():
            day = F.col("pickup_datetime")
            months = changes.select(F.year(day).alias("year"), F.month(day).alias("month")).distinct()
            write_parquet(months, f"{report.rstrip('/')}/{STALE}", mode="append")
            rows = rows.join(bounded_broadcast(changed), SOURCE_PATH, "left_semi")
            write_parquet(rows, staged, mode="overwrite", partition_by=[SOURCE_PATH], dynamic_overwrite=True)
            emptied = accepted.where("num_rows = 0").select(F.col("path").alias(SOURCE_PATH)).join(changed, SOURCE_PATH, "left_semi")
            staging.withdraw(spark, staged, emptied)
    finally:
        plan.remove_copies()
    _report_stale_months(spark, staged, report)
    # noted last, so that a stop before this lets the next run finish the work
    staging.note_staged(staging.entry_versions(new), accepted, staged)
    return changes


def refreshed_before(spark: SparkSession, report: str) -> bool:
    """Whether a refresh of this report has begun, which it only does once report and staged table are complete."""
    return report_upsert.read_hidden(spark, report, STALE, "year int, month int") is not None


def _report_stale_months(spark: SparkSession, staged: str, report: str) -> None:
    """Report the months anew whose trips have changed, also those that a stopped run has left."""
    stale = f"{report.rstrip('/')}/{STALE}"
    write_parquet(spark.createDataFrame([], "year int, month int"), stale, mode="append")
    months = checkpointed(spark.read.parquet(stale).distinct())
    if months.isEmpty():
        return
    day = F.col("pickup_datetime")
    touched = F.year(day).eqNullSafe(months["year"]) & F.month(day).eqNullSafe(months["month"])
    trips = staging.read_staged(spark, staged).join(bounded_broadcast(months), touched, "left_semi")
    report_upsert.replace_months(spark, report, daily_totals(trips), months)
    write_parquet(months.limit(0), stale, mode="overwrite")
