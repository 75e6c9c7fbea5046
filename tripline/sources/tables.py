"""Reading the standard tables and writing results as Parquet.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partitions that a task writes side by side. Up to so many, Spark needs no sort of the rows by partition.
OPEN_PARTITIONS = 64
WRITE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One standard table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_parquet_file(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet file or dataset under its own schema (or ``schema`` when given)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_parquet_glob(
    spark: SparkSession, pattern: str, schema: T.StructType | None = None, recursive: bool = False
) -> DataFrame:
    """Read every dataset matching ``pattern`` as one table (an implicit UNION ALL).

    Giving ``schema`` skips footer inference. ``recursive`` also reads a folder of
    per-file dataset folders, as older staging layouts wrote them.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(pattern)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    dynamic_overwrite: bool = False,
) -> str:
    """Write ``df`` as Parquet. By default an existing target is an error; pass ``mode='overwrite'`` to replace it.

    With ``dynamic_overwrite`` and ``mode='overwrite'`` only the partitions present
    in ``df`` are replaced and the others are left as they are.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_PARTITIONS)
    try:
        writer.parquet(path)
    finally:
        conf.set(setting, before)
    return path


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, partitions: DataFrame) -> int:
    """Overwrite partitions of the table at ``path`` with no rows, so that any reader sees them empty; returns their number.

    ``partitions`` has the partition columns' values, of which NULL is one. A
    dynamic overwrite can't do this, as it leaves partitions alone that it has no
    rows for. Meant for the few partitions whose rows are withdrawn.
    """
    keys = partitions.columns
    folder = F.regexp_replace(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/[^/]*$", "")
    held = spark.read.schema(schema).option("basePath", path).parquet(path).select(folder.alias("_folder"), *keys).distinct()
    same = F.lit(True)
    for key in keys:
        same &= held[key].eqNullSafe(partitions[key])
    rows = T.StructType([f for f in schema.fields if f.name not in keys])
    n = 0
    for found in held.join(partitions, same, "left_semi").select("_folder").toLocalIterator():
        write_parquet(spark.createDataFrame([], rows), found[0], mode="overwrite")
        n += 1
    return n
