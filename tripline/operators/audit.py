"""Audits of landed files, all derived from one footer profile.

The profile (``sources.landed.parquet_footer_profile``) holds one row per entry
and its leaf fields as an array. Every audit here is a projection or aggregate
of that table, so one footer pass feeds the corrupt-file list, the schema
comparison and the drift reports. Field sets are compared with one grouped
aggregate over (field, type) rather than a set operation chained per file, so
the result does not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.columns import monthly_file_month, rebase_path
from tripline.session import bounded_broadcast


def readable(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("ok"))


def parquet_leaf_schema(profile: DataFrame) -> DataFrame:
    """One row per leaf column of each readable entry: index, dotted path as stored, physical type."""
    return readable(profile).select("path", F.inline("fields")).select(
        "path", "column_index", "field_path", "physical_type"
    )


def corrupt_files(profile: DataFrame) -> DataFrame:
    """Entries that do not open as Parquet: empty, error pages, truncated, text."""
    return profile.where(~F.col("ok")).select("path", "file_name", "length")


def _leaves_with_file_marker(profile: DataFrame) -> DataFrame:
    """Leaf rows of readable entries plus one marker row per entry (``_file`` true, no field).

    Counting the marker rows in the same aggregate as the fields gives the
    number of readable entries without a second pass over the profile.
    """
    marker = F.struct(
        F.lit(None).cast("int").alias("column_index"),
        F.lit(None).cast("string").alias("field_path"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("physical_type"),
        F.lit(None).cast("string").alias("logical_type"),
    )
    rows = readable(profile).select("path", F.inline(F.concat("fields", F.array(marker))))
    return rows.withColumn("_file", F.col("field_path").isNull())


def _with_total(per_key: DataFrame) -> DataFrame:
    """Attach the marker group's file count as ``total_files`` and drop the marker row.

    The window runs over the aggregated rows, one per distinct field, so it is
    small whatever the number of files.
    """
    total = F.max(F.when(F.col("_file"), F.col("n_files"))).over(Window.partitionBy())
    out = per_key.withColumn("total_files", F.coalesce(total, F.lit(0)).cast("long"))
    return out.where(~F.col("_file")).drop("_file")


def schema_all_fields(profile: DataFrame) -> DataFrame:
    """Every (field_path, physical_type) found in a readable entry, with how many entries have it."""
    leaves = _leaves_with_file_marker(profile)
    per_field = leaves.groupBy("_file", "field_path", "physical_type").agg(F.count_distinct("path").alias("n_files"))
    return _with_total(per_field).select("field_path", "physical_type", "n_files", "total_files")


def schema_common_fields(profile: DataFrame) -> DataFrame:
    """Fields every readable entry has with the same physical type."""
    return schema_all_fields(profile).where(F.col("n_files") == F.col("total_files"))


def schema_drift_fields(profile: DataFrame) -> DataFrame:
    """Fields missing from, or typed differently in, some readable entries."""
    return schema_all_fields(profile).where(F.col("n_files") < F.col("total_files"))


def column_drift_summary(profile: DataFrame) -> DataFrame:
    """Per column name ignoring case: its spellings and physical types, and how many entries lack it."""
    leaves = _leaves_with_file_marker(profile)
    per_name = leaves.groupBy("_file", F.lower("field_path").alias("column_name")).agg(
        F.sort_array(F.collect_set("field_path")).alias("spellings"),
        F.sort_array(F.collect_set("physical_type")).alias("physical_types"),
        F.count_distinct("path").alias("n_files"),
    )
    out = _with_total(per_name)
    return out.select(
        "column_name", "spellings", "physical_types", "n_files", (F.col("total_files") - F.col("n_files")).alias("n_missing")
    )


def miscased_columns(spark: SparkSession, profile: DataFrame, contract_names: list[str]) -> DataFrame:
    """Stored leaf names that equal a contract column only when case is ignored."""
    names = bounded_broadcast(spark.createDataFrame([(n,) for n in contract_names], "contract_name string"))
    leaves = parquet_leaf_schema(profile)
    joined = leaves.join(names, F.lower("field_path") == F.lower("contract_name"))
    return joined.where(F.col("field_path") != F.col("contract_name")).select(
        "path", F.col("field_path").alias("found_name"), "contract_name"
    )


def schema_drift_timeline(profile: DataFrame) -> DataFrame:
    """For each (field, type): first and last data month of the monthly files carrying it."""
    leaves = (
        readable(profile)
        .select(monthly_file_month("file_name").alias("month"), F.inline("fields"))
        .where(F.col("month").isNotNull())
    )
    return leaves.groupBy("field_path", "physical_type").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("n_months"),
    )


def raw_zone_month_rows(profile: DataFrame) -> DataFrame:
    """Per data month: readable monthly files, declared rows, and distinct file sizes."""
    monthly = readable(profile).withColumn("data_month", monthly_file_month("file_name"))
    return (
        monthly.where(F.col("data_month").isNotNull())
        .groupBy("data_month")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("num_rows").alias("n_rows"),
            F.count_distinct("length").alias("n_distinct_sizes"),
        )
    )


def identical_raw_files(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty entries with byte-identical content.

    Content is reduced to (length, SHA-256) in the JVM before the shuffle, so
    only digests and paths move, never file bytes.
    """
    digests = files.where(F.col("length") > 0).select("path", "length", F.sha2(F.col("content"), 256).alias("digest"))
    groups = digests.groupBy("length", "digest").agg(
        F.sort_array(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("n_entries")
    )
    return groups.where(F.col("n_entries") >= 2).select(
        F.col("paths")[0].alias("first_path"), "paths", "n_entries", "length"
    )


def staging_path_map(profile: DataFrame, landing_root: str, staging_root: str) -> DataFrame:
    """Each readable entry under ``landing_root`` mapped to the same relative path under ``staging_root``."""
    mapped = readable(profile).select("path", rebase_path("path", landing_root, staging_root).alias("staging_path"))
    return mapped.where(F.col("staging_path").isNotNull())


def row_count_reconciliation(profile: DataFrame, decoded: DataFrame) -> DataFrame:
    """Footer row count beside the rows actually decoded, per readable entry."""
    joined = readable(profile).select("path", F.col("num_rows").alias("footer_rows")).join(decoded, "path", "left")
    equal = F.coalesce(F.col("footer_rows") == F.col("decoded_rows"), F.lit(False))
    return joined.select("path", "footer_rows", "decoded_rows", equal.alias("equal"))


def staging_scan_groups(profile: DataFrame) -> DataFrame:
    """How staging reads the raw zone: one row per footer schema, i.e. per Spark scan.

    Each group lists its leaf columns as ``field_path:physical_type`` in footer
    order, its file count, declared rows and the first path by code point.
    """
    ok = readable(profile).select(
        "schema_key",
        "path",
        "num_rows",
        F.transform("fields", lambda f: F.concat_ws(":", f["field_path"], f["physical_type"])).alias("columns"),
    )
    return ok.groupBy("schema_key").agg(
        F.first("columns").alias("columns"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("num_rows").alias("n_rows"),
        F.min("path").alias("first_path"),
    )


# Reference SQL (DuckDB dialect) over the view raw_files, for audits DuckDB can state directly.

FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length, modified_at FROM raw_files
"""

IDENTICAL_RAW_FILES_SQL = """
SELECT list_sort(list(path))[1] AS first_path, list_sort(list(path)) AS paths,
       count(*) AS n_entries, any_value(length) AS length
FROM raw_files WHERE length > 0
GROUP BY content HAVING count(*) >= 2
"""
