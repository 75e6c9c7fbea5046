"""Incremental versions of the reports and audits on Structured Streaming.

Each function takes a streaming DataFrame (for example
``spark.readStream.schema(...).parquet(folder)`` over a folder new files land
in) and returns the streaming result. ``run_to_table`` drives a result into a
Parquet table with a checkpoint, so a restart after a stop resumes from the
last committed micro-batch and neither loses nor double-counts rows.

No watermark is set: a late row still updates its day, as the batch report
would. State therefore holds one small aggregate row per key (day, zone or
download target), not rows; with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) it can exceed memory.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.reports import report_measures
from tripline.operators.transfers import TARGET
from tripline.sources.landed import parquet_footer_profile

# Keys each aggregate result is upserted by, and its bucket count: one row per
# day or zone stays small at any scale; download targets grow with the crawl.
DAILY_KEYS = ["year", "month", "day"]
LOCATION_KEYS = ["PULocationID"]
TRANSFER_KEYS = list(TARGET)
SMALL_RESULT_BUCKETS = 8
TARGET_BUCKETS = 64

# Partition columns of an aggregate's table, and the folder beside them that names each bucket's current version.
BUCKET, VERSION, VERSIONS = "_bucket", "_version", "_versions"


def read_arriving(spark, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land under ``folder`` (one level of subfolders included).

    The schema is given, not inferred, so a new file with drifted columns cannot
    change the stream's schema. ``max_files_per_trigger`` caps each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/*")


def streaming_daily_totals(trips: DataFrame) -> DataFrame:
    """The daily report kept current: one running aggregate row per pickup day, NULL day included."""
    per_day = trips.groupBy(F.to_date("pickup_datetime").alias("_day")).agg(*report_measures())
    measures = [c for c in per_day.columns if c != "_day"]
    return per_day.select(
        F.year("_day").alias("year"), F.month("_day").alias("month"), F.dayofmonth("_day").alias("day"), *measures
    )


def streaming_location_stats(trips: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Per zone: running count of the non-NULL key and running means of trip time and distance."""
    return trips.groupBy(key).agg(
        F.count(key).alias("trip_count"),
        F.avg("trip_time").alias("avg_trip_time"),
        F.avg("trip_miles").alias("avg_trip_miles"),
    )


def streaming_transfer_status(log: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Per download target: distinct attempts so far and the latest one's id, exit code and outcome.

    Repeated log lines are dropped by ``attempt_id`` before counting; the
    dedup state is keyed by attempt id and so spreads evenly over partitions.
    By default every attempt id seen is remembered, so a copy arriving at any
    time counts once. If copies are known to arrive within a delay such as
    ``"2 days"`` of their ``started_at``, ``copies_within`` lets Spark forget
    older ids and keeps that state bounded.
    """
    if copies_within:
        # Watermarks need a zoned timestamp; the cast only shifts all times alike.
        timed = log.withColumn("_event_time", F.col("started_at").cast("timestamp"))
        attempts = (
            timed.withWatermark("_event_time", copies_within)
            .dropDuplicatesWithinWatermark(["attempt_id"])
            .drop("_event_time")
        )
    else:
        attempts = log.dropDuplicates(["attempt_id"])
    per_target = attempts.groupBy(*TARGET).agg(
        F.count(F.lit(1)).alias("n_attempts"), F.max(F.struct("started_at", "attempt_id", "exit_code")).alias("_last")
    )
    return per_target.select(
        *TARGET,
        "n_attempts",
        F.col("_last.attempt_id").alias("last_attempt_id"),
        F.col("_last.exit_code").alias("last_exit_code"),
        F.coalesce(F.col("_last.exit_code") == 0, F.lit(False)).alias("succeeded"),
    )


def streaming_footer_audit(files: DataFrame) -> DataFrame:
    """Footer profile of each entry as it lands (stateless: each entry is profiled once, in its micro-batch)."""
    return parquet_footer_profile(files).select(
        "path", "file_name", "ok", "num_rows", "num_columns", "num_row_groups"
    )


def _current_versions(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version of each bucket of ``target``, or None if nothing was merged there."""
    try:
        notes = spark.read.schema(f"{BUCKET} int, {VERSION} string").parquet(f"{target}/{VERSIONS}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return notes.groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION))


def _current_rows(spark: SparkSession, target: str, versions: DataFrame) -> DataFrame:
    # one row for each bucket, so this side never grows with the table
    return spark.read.parquet(target).join(F.broadcast(versions), [BUCKET, VERSION], "left_semi").drop(VERSION)


def _switch_to(spark: SparkSession, target: str, version: str, buckets: list[int]) -> None:
    """Make ``version`` the current one of ``buckets``: one small file, which is there as a whole or not at all."""
    notes = spark.createDataFrame([(b, version) for b in buckets], f"{BUCKET} int, {VERSION} string")
    notes.coalesce(1).write.mode("append").parquet(f"{target}/{VERSIONS}")


def upsert_buckets(batch: DataFrame, target: str, keys: list[str], buckets: int = 64) -> None:
    """Replace the rows of ``batch``'s keys in the Parquet table ``target``, writing only their buckets anew.

    The table is partitioned by a hash bucket of the keys. Existing rows of the
    touched buckets are read (partition-pruned), rows whose keys the batch
    updates are dropped with a null-safe anti join, and the result is written as
    a new version of these buckets. Readers go on with the older one until the
    new one is complete, so a stop at any time loses nothing. A replayed
    micro-batch carries the same full values and only makes an equal version.
    Older versions stay in storage.
    """
    spark = batch.sparkSession
    rows = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    try:
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        merged, number = rows, 0
        versions = _current_versions(spark, target)
        if versions is not None:
            number = int(versions.agg(F.max(VERSION)).first()[0].split("-")[0][1:]) + 1
            existing = _current_rows(spark, target, versions).where(F.col(BUCKET).isin(touched))
            updated = rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            same = F.lit(True)
            for k in keys:
                same = same & existing[k].eqNullSafe(updated[f"_new_{k}"])
            merged = existing.join(updated, same, "left_anti").unionByName(rows)
        version = f"v{number:012d}-{uuid.uuid4().hex[:8]}"
        merged.write.partitionBy(BUCKET).parquet(f"{target}/{VERSION}={version}")
        _switch_to(spark, target, version, touched)
    finally:
        rows.unpersist()


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """A result table written by ``run_to_table``: its current rows, without the columns it is partitioned by."""
    versions = _current_versions(spark, target)
    return spark.read.parquet(target) if versions is None else _current_rows(spark, target, versions).drop(BUCKET)


def run_to_table(
    result: DataFrame,
    target: str,
    checkpoint: str,
    *,
    keys: list[str] | None = None,
    buckets: int = 64,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing a streaming result to the Parquet table ``target``.

    An aggregate (``keys`` given) runs in update mode: each micro-batch carries
    only the keys whose aggregates changed and is merged with
    ``upsert_buckets``, so work per micro-batch follows the changes, not the
    table size. A stateless result (no ``keys``) appends through the
    exactly-once file sink. ``available_now`` processes what has arrived and
    stops; otherwise the query runs every ``processing_time``.
    """
    writer = result.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if keys:

        def merge(batch: DataFrame, batch_id: int) -> None:
            upsert_buckets(batch, target, keys, buckets)

        return writer.outputMode("update").foreachBatch(merge).start()
    return writer.outputMode("append").format("parquet").option("path", target).start()
