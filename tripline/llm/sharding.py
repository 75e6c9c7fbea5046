"""Spread records over weighted shards so that a changed number of shards moves few of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.session import bounded_broadcast, checkpointed, plan_size_bound
from tripline.sources.tables import write_parquet

# Bytes that a shard's files are planned to have.
FILE_BYTES = 256 << 20

# Groups that the rows of a shard are numbered in, side by side.
NUMBERING_GROUPS = 1024


def rendezvous_shard(key: str | Column, weights: list[float]) -> Column:
    """The shard, from 0, that wins ``key``: each shard draws a number from the hash of key and shard.

    A shard wins a share of the keys in proportion to its weight. Adding a shard
    moves only the keys that the new one wins; removing one moves only its own.
    The result depends on nothing but the key and the weights. Null keys all
    fall to one shard, as any other single key does.
    """
    if not weights or any(not w > 0 for w in weights):
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(s: Column) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(key) if isinstance(key, Column) else F.col(key), s["shard"]), 12) + 0.5) / float(2**52)
        return F.struct((F.log(uniform) / s["weight"]).alias("score"), (-s["shard"]).alias("shard"))

    return (-F.array_max(F.transform(shards, draw))["shard"]).cast("int")


def number_within(rows: DataFrame, shard: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order fixed by the rows' values.

    Equal rows are counted first and numbered together, so neither a large shard
    nor a row that is repeated very often lands in one task. A column named like
    ``slot`` is replaced. No rows give no rows.
    """
    columns = [c for c in rows.columns if c != slot]
    alike = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    alike = checkpointed(alike.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(NUMBERING_GROUPS)).cast("int")))
    earlier = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = alike.groupBy(shard, "_group").agg(F.sum("_copies").alias("_rows"))
    groups = groups.select(
        F.col(shard).alias("_shard"), F.col("_group").alias("_in_group"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first")
    )
    before = Window.partitionBy(shard, "_group").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = alike.withColumn("_before", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    # at most NUMBERING_GROUPS rows for each shard
    placed = placed.join(bounded_broadcast(groups), placed[shard].eqNullSafe(F.col("_shard")) & (F.col("_group") == F.col("_in_group")))
    start = F.col("_first") + F.col("_before")
    return placed.select(*columns, F.explode(F.sequence(start, start + F.col("_copies") - 1)).alias(slot))


def write_shards(docs: DataFrame, shard: Column, shards: int, folder: str, files_per_shard: int | None = None) -> DataFrame:
    """Write whole rows to ``folder``, one sub-folder a shard, and return them as read back, with ``shard`` and ``slot``.

    Rows are shuffled once, straight to the file that they belong to. By default a
    shard has as many files as its share of the input needs at FILE_BYTES each;
    rows are dealt to them in turn, so that equal rows spread as well.
    A slot is a row's place in its shard, from 0 without gaps, file after file.
    Columns of ``docs`` named shard or slot are replaced. No rows give no rows.
    """
    rows = docs.drop("shard", "slot")
    if files_per_shard is None:
        # a plan without a known size is dealt to about as many files as a shuffle has partitions
        size = plan_size_bound(docs)
        files_per_shard = math.ceil(size / shards / FILE_BYTES) if size is not None else math.ceil(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards)
    files = max(1, files_per_shard)
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(files))
    dealt = rows.withColumn("shard", shard.cast("int")).withColumn("_file", (F.col("shard") * files + turn).cast("int"))
    write_parquet(dealt.repartitionById(shards * files, "_file").drop("_file"), folder, partition_by=["shard"])
    return read_shards(docs.sparkSession, folder, rows.schema)


def read_shards(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_shards`` has written, with ``shard`` and ``slot``; ``schema`` is that of the rows alone."""
    held = spark.read.schema(T.StructType([*schema.fields, T.StructField("shard", T.IntegerType())])).parquet(folder)
    placed = held.select("*", F.col("_metadata.file_name").alias("_name"), F.col("_metadata.row_index").alias("_index"))
    sizes = placed.groupBy("shard", "_name").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("shard").alias("_shard"), F.col("_name").alias("_file"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    starts = bounded_broadcast(checkpointed(starts))
    out = placed.join(starts, (F.col("shard") == F.col("_shard")) & (F.col("_name") == F.col("_file")))
    return out.select(*[held[f.name] for f in schema.fields], "shard", (F.col("_first") + F.col("_index")).alias("slot"))
