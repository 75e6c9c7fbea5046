"""Keep a saved daily report current as new batches of trips arrive.

The report is a Parquet table partitioned by (year, month). Beside it, in the
hidden folder ``_contributions`` (Spark readers skip names starting with '_'),
each batch's daily partial totals are kept, partitioned by the batch's name.
The report's first state is captured there once as the ``__base__`` batch; a
row in ``_base_saved`` says that this capture is complete.

Merging a batch of new rows:

1. its daily partials are written to ``_contributions``, replacing what an
   earlier merge of the same batch left (dynamic partition overwrite);
2. every month the batch touches is recomputed as the sum of all contributions
   of that month and written over that month's report partition only; a month
   left without contributions is emptied.

Both steps are idempotent, so applying the same batch again, or re-running after
a failure at any point, gives the same report. A file whose rows arrive in two
batches counts with both. Late rows add to days already present; untouched
months are never rewritten. Only one row per (batch, day) is ever stored or
shuffled, never trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.reports import report_measures, sort_by_date
from tripline.session import bounded_broadcast, checkpointed
from tripline.sources.tables import empty_partitions, write_parquet
from tripline.trips import SUMMED_MEASURES

BASE = "__base__"
KEYS = ["year", "month", "day"]
COUNTS = ["trip_count", "airport_trip_count"]
TOTALS = [f"total_{m}" for m in SUMMED_MEASURES]

REPORT_SCHEMA = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in KEYS]
    + [T.StructField("trip_count", T.LongType())]
    + [T.StructField(t, T.LongType() if t == "total_trip_time" else T.DoubleType()) for t in TOTALS]
    + [T.StructField("airport_trip_count", T.LongType())]
)


def daily_partials(trips: DataFrame) -> DataFrame:
    """Daily report measures per pickup day."""
    per = trips.groupBy(F.to_date("pickup_datetime").alias("_day")).agg(*report_measures())
    return per.select(
        F.year("_day").alias("year"),
        F.month("_day").alias("month"),
        F.dayofmonth("_day").alias("day"),
        *[c for c in REPORT_SCHEMA.fieldNames() if c not in KEYS],
    )


def _merge(parts: DataFrame) -> DataFrame:
    """Add partial rows of the same day: counts add; totals add over non-NULL parts (NULL if none)."""
    aggs = [F.sum(c).cast("long").alias(c) for c in COUNTS] + [F.sum(c).alias(c) for c in TOTALS]
    merged = parts.groupBy(*KEYS).agg(*aggs)
    return merged.select(*REPORT_SCHEMA.fieldNames())


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The saved report, sorted by day."""
    df = spark.read.schema(REPORT_SCHEMA).option("basePath", path).parquet(path)
    return sort_by_date(df.select(*REPORT_SCHEMA.fieldNames()))


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a daily report partitioned by (year, month); an existing target is an error unless overwriting."""
    write_parquet(report.select(*REPORT_SCHEMA.fieldNames()), path, mode=mode, partition_by=["year", "month"])


def read_hidden(spark: SparkSession, path: str, name: str, schema: T.StructType | str) -> DataFrame | None:
    """The table kept beside the report under ``name``, or None if it was never written."""
    folder = f"{path.rstrip('/')}/{name}"
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def _save_contribution(rows: DataFrame, path: str, batch: str) -> None:
    write_parquet(
        rows.select(F.lit(batch).alias("batch"), *REPORT_SCHEMA.fieldNames()),
        f"{path.rstrip('/')}/_contributions",
        mode="overwrite",
        partition_by=["batch"],
        dynamic_overwrite=True,
    )


def _save_base(spark: SparkSession, path: str) -> None:
    """Capture the report as it was before the first merge, unless that was done completely before."""
    saved = read_hidden(spark, path, "_base_saved", "complete boolean")
    if saved is not None and not saved.isEmpty():
        return
    _save_contribution(spark.read.schema(REPORT_SCHEMA).option("basePath", path).parquet(path), path, BASE)
    # The report changes only after this row is there, so a stop before it lets the next merge start over.
    write_parquet(spark.range(1).select(F.lit(True).alias("complete")), f"{path.rstrip('/')}/_base_saved", mode="overwrite")


def upsert_daily_report(spark: SparkSession, path: str, new_trips: DataFrame, batch: str) -> DataFrame:
    """Merge the daily totals of ``new_trips`` into the report saved at ``path`` and return the report.

    ``batch`` names these rows: merging a batch of the same name again replaces
    it, and batches of different names add up.
    """
    if batch == BASE:
        raise ValueError(f"{BASE!r} names the report's first state")
    _save_base(spark, path)
    partials = checkpointed(daily_partials(new_trips))
    schema = T.StructType([T.StructField("batch", T.StringType())] + REPORT_SCHEMA.fields)
    earlier = read_hidden(spark, path, "_contributions", schema)
    months = partials.select("year", "month")
    if earlier is not None:
        # months that only an earlier version of this batch had change too
        months = months.unionByName(earlier.where(F.col("batch") == batch).select("year", "month"))
    touched = checkpointed(months.distinct().select(F.col("year").alias("_y"), F.col("month").alias("_m")))
    _save_contribution(partials, path, batch)
    if partials.isEmpty():
        named = spark.createDataFrame([(batch,)], "batch string")
        empty_partitions(spark, f"{path.rstrip('/')}/_contributions", schema, named)
    all_parts = read_hidden(spark, path, "_contributions", schema)
    same_month = all_parts["year"].eqNullSafe(touched["_y"]) & all_parts["month"].eqNullSafe(touched["_m"])
    replace_months(spark, path, _merge(all_parts.join(bounded_broadcast(touched), same_month, "left_semi")), touched.toDF("year", "month"))
    return read_report(spark, path)


def replace_months(spark: SparkSession, path: str, rows: DataFrame, months: DataFrame) -> None:
    """Write ``rows`` over the report's partitions for ``months`` (year, month); months without rows become empty."""
    rows = checkpointed(rows.select(*REPORT_SCHEMA.fieldNames()))
    write_parquet(rows, path, mode="overwrite", partition_by=["year", "month"], dynamic_overwrite=True)
    kept = rows.select(F.col("year").alias("_y"), F.col("month").alias("_m")).distinct()
    same = months["year"].eqNullSafe(kept["_y"]) & months["month"].eqNullSafe(kept["_m"])
    left = checkpointed(months.join(kept, same, "left_anti"))
    if not left.isEmpty():
        empty_partitions(spark, path, REPORT_SCHEMA, left)
