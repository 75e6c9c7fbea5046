"""One table for analysts: every landed trip once, with the names of its zones and base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.plans import staging
from tripline.session import bounded_broadcast, checkpointed
from tripline.sources import landed
from tripline.sources.tables import write_parquet
from tripline.trips import TRIP_COLUMNS


def newest_copies(profile: DataFrame) -> DataFrame:
    """The profile with ``reason``: why an entry is left out, or NULL for the newest copy of each file name that has rows."""
    usable = F.col("ok") & (F.col("num_rows") > 0)
    newest = Window.partitionBy("file_name", usable).orderBy(F.col("modified_at").desc(), F.col("path").desc())
    reason = F.when(~F.col("ok"), F.col("error")).when(~usable, "no rows").when(F.row_number().over(newest) > 1, "a newer copy has landed")
    return profile.withColumn("reason", reason)


def with_names(trips: DataFrame, zones: DataFrame, bases: DataFrame) -> DataFrame:
    """Add borough and zone of both ends and the base's name and licensee; NULL where the lookup lacks the key."""
    out = trips
    for end, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = zones.select(F.col("location_id").alias(f"_{end}"), F.col("borough").alias(f"{end}_borough"), F.col("zone").alias(f"{end}_zone"))
        out = out.join(bounded_broadcast(names), F.col(key) == F.col(f"_{end}"), "left").drop(f"_{end}")
    names = bases.select(F.col("base_num").alias("_base"), "base_name", "licensee")
    return out.join(bounded_broadcast(names), F.col("dispatching_base_num") == F.col("_base"), "left").drop("_base")


def build_trip_table(spark: SparkSession, files: DataFrame, zones: DataFrame, bases: DataFrame, target: str, copy_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the distinct trips of the newest copies to ``target``, by month of pickup.

    Returns the table read back, and the entries left out with the reason. Entries are
    read in full first, so a file with damaged pages is left out whole. Landing the same file again changes nothing.
    """
    profile = landed.parquet_footer_profile(files)
    if "content" in files.columns:
        profile = staging.mark_damaged_pages(profile, files)
    judged = checkpointed(newest_copies(profile))
    plan = staging.plan_inputs(files, judged.where("reason IS NULL"), copy_root)
    try:
        trips = staging.staged_rows(spark, plan).select(*TRIP_COLUMNS).distinct()
        named = with_names(trips, zones, bases).withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
        write_parquet(named, target, partition_by=["pickup_month"])
    finally:
        plan.remove_copies()
    left_out = judged.where("reason IS NOT NULL").select("path", "file_name", "length", "reason")
    return spark.read.schema(named.schema).parquet(target).drop("pickup_month"), left_out
