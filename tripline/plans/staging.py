"""Staging: conform every readable landed trip file to the trip contract and write one table.

Monthly files drift in type and spelling, so they cannot be read as one dataset:
``mergeSchema`` rejects differing numeric types and an imposed read schema
rejects INT64 read as double. Instead:

1. One footer pass (``parquet_footer_profile``) finds the readable entries and
   gives each a ``schema_key``; equal keys mean equal footer schemas.
2. Each schema group is one Spark Parquet scan over all its files, so the
   vectorized reader splits row groups across tasks and prunes columns.
3. Each group is conformed (cast, rename, add missing columns) *before* the
   union, so every staged row shares one schema.
4. The union is written partitioned by ``source_path``. A scan split never spans
   two files, so each task writes one or two partitions and nothing shuffles.

Only the schema groups reach the driver, with their file lists if files are read in place.

When the file table carries bytes whose paths the cluster cannot read (a
saved listing), ``copy_root`` names shared storage to land copies in first: one
folder per run, with one folder per schema, which is deleted once the rows are staged.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.conform import conform_schema
from tripline.session import bounded_broadcast, checkpointed
from tripline.sources import landed
from tripline.sources.storage import remove_own_folder
from tripline.sources.tables import empty_partitions, write_parquet
from tripline.trips import TRIP_SCHEMA, staged_schema

SOURCE_PATH = "source_path"
# Folder beside the staged partitions that says which version of each entry they hold; Spark's readers skip it.
ENTRIES = "_entries"


class UnreadableEntriesError(RuntimeError):
    """Some landed entries are not complete Parquet files and skipping was not asked for."""

    def __init__(self, paths: list[str], total: int):
        shown = ", ".join(paths[:10])
        super().__init__(f"{total} landed entries are not readable Parquet: {shown}{' ...' if total > 10 else ''}")
        self.paths = paths
        self.total = total


@dataclass
class StagingInput:
    """Readable entries grouped by footer schema, plus where their bytes can be read."""

    groups: list[tuple[str, list[str]]]
    locations: DataFrame | None
    skipped: DataFrame
    copies: str | None = None

    def remove_copies(self) -> None:
        """Delete the copies that were made for this staging run."""
        if self.copies:
            remove_own_folder(self.copies)


def check_readable(profile: DataFrame, skip_unreadable: bool) -> DataFrame:
    """The unreadable entries; raises ``UnreadableEntriesError`` if there are any and skipping is off."""
    bad = profile.where(~F.col("ok")).select("path", "file_name", "length", "error")
    if not skip_unreadable:
        sample = [r.path for r in bad.select("path").orderBy("path").limit(10).collect()]
        if sample:
            raise UnreadableEntriesError(sample, bad.count())
    return bad


def plan_inputs(
    files: DataFrame, profile: DataFrame, copy_root: str | None, skip_unreadable: bool = False
) -> StagingInput:
    """Group readable entries by schema and, with ``copy_root``, land their bytes there first."""
    skipped = check_readable(profile, skip_unreadable)
    ok = profile.where(F.col("ok")).select("path", "schema_key")
    if copy_root is None:
        grouped = ok.groupBy("schema_key").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("schema_key")
        return StagingInput([(r.schema_key, list(r.paths)) for r in grouped.collect()], None, skipped)
    copies = f"{copy_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    framed = files.where(landed.framed_as_parquet("content")).join(bounded_broadcast(ok), "path")
    # The copy table is small (one row per file); materialise it once so the
    # side effect is not repeated when the plan is re-evaluated.
    locations = checkpointed(landed.land_copies(framed, copies, folder="schema_key"))
    keys = [r.schema_key for r in ok.select("schema_key").distinct().orderBy("schema_key").collect()]
    return StagingInput([(key, [f"{copies}/{key}"]) for key in keys], locations, skipped, copies)


def conform_trips(df: DataFrame, strict: bool = False) -> DataFrame:
    """Exactly ``source_path`` and the 24 trip columns in contract order, drifting types cast."""
    return conform_schema(df, TRIP_SCHEMA, strict=strict, only_contract=True, keep=[SOURCE_PATH])


def _copy_names(locations: DataFrame) -> DataFrame:
    """Copy file name to source path; one row per file, broadcast when its size is proven small."""
    return bounded_broadcast(
        locations.select(F.col("path").alias(SOURCE_PATH), F.substring_index("copy_path", "/", -1).alias("_copy_name")),
    )


def with_source_path(raw: DataFrame, plan: StagingInput, name: str = SOURCE_PATH) -> DataFrame:
    """A scan of landed files or their copies, with the path of the entry that each row comes from."""
    if plan.locations is None:
        # The scan reports each file as an encoded URI; decode it (keeping a literal '+')
        # so the source path equals the listing's path.
        encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        return raw.withColumn(name, F.url_decode(encoded))
    names = _copy_names(plan.locations).withColumnRenamed(SOURCE_PATH, name)
    return raw.withColumn("_copy_name", F.col("_metadata.file_name")).join(names, "_copy_name").drop("_copy_name")


def staged_rows(spark: SparkSession, plan: StagingInput, strict: bool = False) -> DataFrame:
    """The conformed union of every schema group (lazy); ``strict`` makes a bad value fail the job."""
    parts = [conform_trips(with_source_path(spark.read.parquet(*paths), plan), strict) for _, paths in plan.groups]
    if not parts:
        return spark.createDataFrame([], staged_schema(SOURCE_PATH))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """The staged table: schema given, so partition values are read back as the exact stored strings."""
    return (
        spark.read.schema(staged_schema(SOURCE_PATH))
        .option("basePath", target)
        .parquet(target)
        .select(SOURCE_PATH, *TRIP_SCHEMA.fieldNames())
    )


def mark_damaged_pages(profile: DataFrame, files: DataFrame) -> DataFrame:
    """The profile with entries whose data pages do not decode to the footer's row count marked unreadable.

    Every page of every readable entry is decoded (in Python, one row group at
    a time), so this costs a full read; staging asks for it with ``verify_pages``.
    """
    if "content" not in files.columns:
        raise ValueError("page verification needs a file table with a content column")
    decoded = landed.decoded_row_counts(files.where(landed.framed_as_parquet("content")))
    checked = profile.join(decoded, "path", "left").withColumn(
        "_damaged", F.col("ok") & ~F.coalesce(F.col("decoded_rows") == F.col("num_rows"), F.lit(False))
    )
    marked = checked.withColumn(
        "error", F.when(F.col("_damaged"), F.lit("data pages do not decode to the footer's row count")).otherwise(F.col("error"))
    ).withColumn("ok", F.col("ok") & ~F.col("_damaged"))
    return marked.select(*profile.columns)


def stage_directory(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    *,
    copy_root: str | None = None,
    skip_unreadable: bool = False,
    mode: str = "errorifexists",
    strict: bool = False,
    verify_pages: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Stage every readable entry into ``target`` (partitioned by source path).

    Returns the staged table read back and the skipped (unreadable) entries.
    Raises ``UnreadableEntriesError`` on an unreadable entry unless
    ``skip_unreadable`` is set. An existing target is an error unless ``mode``
    is ``'overwrite'``. With ``strict`` a value that does not cast to its
    contract type fails the job instead of becoming NULL. With ``verify_pages``
    an entry whose pages do not decode counts as unreadable too.
    """
    profile = landed.parquet_footer_profile(files)
    profile = checkpointed(mark_damaged_pages(profile, files) if verify_pages else profile)
    plan = plan_inputs(files, profile, copy_root, skip_unreadable)
    try:
        write_parquet(staged_rows(spark, plan, strict), target, mode=mode, partition_by=[SOURCE_PATH])
    finally:
        plan.remove_copies()
    note_staged(entry_versions(files), profile.where("ok"), target)
    return read_staged(spark, target), plan.skipped


def entry_versions(files: DataFrame) -> DataFrame:
    """Per entry a value that changes with its bytes: their digest, or size and time where only these are listed."""
    version = F.sha2("content", 256) if "content" in files.columns else F.concat_ws(" ", "length", "modified_at")
    return files.select("path", version.alias("version"))


def note_staged(versions: DataFrame, staged: DataFrame, target: str) -> None:
    """Record beside the staged table which version of each entry it now holds."""
    noted = versions.join(staged.select("path"), "path", "left_semi").withColumn("noted_at", F.current_timestamp())
    write_parquet(noted, f"{target.rstrip('/')}/{ENTRIES}", mode="append")


def staged_versions(spark: SparkSession, target: str) -> DataFrame:
    """Per entry (path) the version that the staged table holds, NULL if it was withdrawn."""
    schema = "path string, version string, noted_at timestamp"
    try:
        notes = spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{ENTRIES}")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        notes = spark.createDataFrame([], schema)
    return notes.groupBy("path").agg(F.max_by("version", "noted_at").alias("staged_version"))


def resume_staging(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    *,
    copy_root: str | None = None,
    skip_unreadable: bool = True,
) -> DataFrame:
    """Finish a staging run that stopped part-way, ending with the table one full run would give.

    An entry counts as staged only when the notes beside the table name its
    present version; they are written after the rows. All other entries are
    staged with dynamic partition overwrite, which replaces just their
    partitions; complete partitions are not touched. Running it again after a
    success stages nothing. Partitions of entries that have vanished or become
    unreadable are emptied.
    """
    profile = checkpointed(landed.parquet_footer_profile(files))
    versions = checkpointed(entry_versions(files))
    todo = versions.join(staged_versions(spark, target), "path", "left").where(~F.col("version").eqNullSafe(F.col("staged_version")))
    todo_profile = checkpointed(profile.join(todo.select("path"), "path", "left_semi"))
    check_readable(profile, skip_unreadable)
    if not todo_profile.where("ok").isEmpty():
        todo_paths = bounded_broadcast(todo_profile.select("path"))
        plan = plan_inputs(files.join(todo_paths, "path", "left_semi"), todo_profile, copy_root, skip_unreadable)
        try:
            write_parquet(staged_rows(spark, plan), target, mode="overwrite", partition_by=[SOURCE_PATH], dynamic_overwrite=True)
        finally:
            plan.remove_copies()
        note_staged(versions, todo_profile.where("ok"), target)
    present = profile.where("ok AND num_rows > 0").select(F.col("path").alias(SOURCE_PATH))
    withdraw(spark, target, read_staged(spark, target).select(SOURCE_PATH).distinct().join(bounded_broadcast(present), SOURCE_PATH, "left_anti"))
    return read_staged(spark, target)


def withdraw(spark: SparkSession, target: str, gone: DataFrame) -> None:
    """Empty the staged partitions of the entries in ``gone`` (source_path), and forget which version they held."""
    gone = checkpointed(gone.select(SOURCE_PATH))
    if gone.isEmpty():
        return
    empty_partitions(spark, target, staged_schema(SOURCE_PATH), gone)
    forgotten = gone.select(F.col(SOURCE_PATH).alias("path"), F.lit(None).cast("string").alias("version"), F.current_timestamp().alias("noted_at"))
    write_parquet(forgotten, f"{target.rstrip('/')}/{ENTRIES}", mode="append")


def stage_file(
    spark: SparkSession,
    files: DataFrame,
    path: str,
    target: str,
    *,
    copy_root: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read one landed entry under its own schema, conform it, and write its staged copy to ``target``.

    Fails, writing nothing, if the entry is not a complete Parquet file.
    """
    one = files.where(F.col("path") == path)
    profile = checkpointed(landed.parquet_footer_profile(one))
    found = profile.select("path", "ok", "error").collect()
    if not found:
        raise FileNotFoundError(path)
    if not found[0].ok:
        raise UnreadableEntriesError([path], 1)
    plan = plan_inputs(one, profile, copy_root)
    try:
        write_parquet(staged_rows(spark, plan), target, mode=mode)
    finally:
        plan.remove_copies()
    return spark.read.parquet(target)
