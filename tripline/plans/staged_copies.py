"""Stage landed files with every column they have, whatever it is, one copy for each file.

Files whose footers declare the same columns share one scan and one write.
Beside the copies lies a table of entries, which says where each one's copy is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.conform import match_columns
from tripline.plans import staging
from tripline.session import checkpointed
from tripline.sources import landed
from tripline.sources.tables import write_parquet

# Columns whose type or spelling differs between monthly files, and what each copy has.
STEADY_COLUMNS = {"DOLocationID": T.LongType(), "PULocationID": T.LongType(), "airport_fee": T.DoubleType()}
# Folder of the copies below the table of entries; Spark's readers skip it when they read that table.
COPIES = "_copies"
RESULT = "source_path string, pos int, column_name string, column_type string, n_rows long, n_values long"


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _converted(df: DataFrame, name: str, data_type: T.DataType) -> Column:
    """The column as ``data_type``; NULL for values that can't be converted, or all if its type can't be."""
    try:
        wanted = F.col(quoted(name)).try_cast(data_type)
        df.select(wanted)  # analysed at once, so a type without a conversion fails here
        return wanted
    except AnalysisException:
        return F.lit(None).cast(data_type)


def with_steady_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    """All columns of ``df`` in place, the steady ones converted and respelled; absent ones are appended. ``keep`` comes first."""
    own = [c for c in df.columns if c not in keep]
    found = match_columns(own, list(STEADY_COLUMNS))
    respelled = {old: new for new, old in found.items() if old is not None}
    columns = [_converted(df, c, STEADY_COLUMNS[respelled[c]]).alias(respelled[c]) if c in respelled else F.col(quoted(c)) for c in own]
    absent = [F.lit(None).cast(t).alias(c) for c, t in STEADY_COLUMNS.items() if found[c] is None]
    return df.select(*[F.col(quoted(k)) for k in keep], *columns, *absent)


def ambiguous_names(fields: str = "fields") -> Column:
    """Whether two top-level columns of a footer have names that are equal ignoring case."""
    flat = F.transform(F.filter(fields, lambda f: f["field_path"] == f["name"]), lambda f: F.lower(f["name"]))
    nested = F.filter(fields, lambda f: f["field_path"] != f["name"])
    tops = F.array_distinct(F.transform(nested, lambda f: F.substring_index(f["field_path"], ".", 1)))
    names = F.concat(flat, F.transform(tops, F.lower))
    return F.size(F.array_distinct(names)) < F.size(names)


def _free_name(name: str, taken: list[str]) -> str:
    while name.lower() in {t.lower() for t in taken}:
        name = f"{name}_"
    return name


def stage_copies(
    spark: SparkSession, files: DataFrame, target: str, *, copy_root: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write a copy of every whole file in ``files`` and list the columns of each copy.

    Returns one row per entry and column (source_path, pos, column_name, column_type,
    n_rows, n_values), and the entries that were not staged with the reason:
    files that can't be read to the end, and those with two column names that are
    equal ignoring case. An existing ``target`` is an error unless ``mode`` is
    'overwrite'. Files without rows share one empty copy for each set of columns.
    """
    profile = staging.mark_damaged_pages(landed.parquet_footer_profile(files), files)
    profile = checkpointed(profile.withColumn("_twice", F.coalesce(F.col("ok") & ambiguous_names(), F.lit(False))))
    reason = F.when(F.col("_twice"), "two column names are equal ignoring case").when(~F.col("ok"), F.col("error"))
    rejected = profile.where("_twice OR NOT ok").select("path", reason.alias("reason"))
    good = profile.where("ok AND NOT _twice")
    plan = staging.plan_inputs(files, good, copy_root)
    try:
        folder = F.concat(F.lit(f"{COPIES}/"), "schema_key", F.when(F.col("num_rows") == 0, "/empty").otherwise("/rows"))
        write_parquet(good.select(F.col("path").alias("source_path"), folder.alias("folder"), F.col("num_rows").alias("n_rows")), target, mode=mode)
        listed = [_stage_group(spark, key, paths, plan, good, f"{target.rstrip('/')}/{COPIES}/{key}") for key, paths in plan.groups]
    finally:
        plan.remove_copies()
    columns = spark.createDataFrame([], RESULT)
    for part in listed:
        columns = columns.unionByName(part)
    return columns, rejected


def _stage_group(spark: SparkSession, key: str, paths: list[str], plan: staging.StagingInput, good: DataFrame, folder: str) -> DataFrame:
    """Write the copies of all files with one set of columns; returns what each copy holds."""
    raw = spark.read.parquet(*paths)
    origin = _free_name("source_path", raw.columns)
    tagged = staging.with_source_path(raw, plan, origin)
    rows = with_steady_columns(tagged, keep=[origin])
    own = [f for f in rows.schema.fields if f.name != origin]
    write_parquet(rows, f"{folder}/rows", partition_by=[origin])
    write_parquet(rows.drop(origin).limit(0), f"{folder}/empty")

    kept = spark.read.schema(rows.schema).option("basePath", f"{folder}/rows").parquet(f"{folder}/rows")
    counts = kept.groupBy(F.col(quoted(origin)).alias("source_path")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array(*[F.count(quoted(f.name)) for f in own]).alias("_values")
    )
    named = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in own])
    entries = good.where(F.col("schema_key") == key).select(F.col("path").alias("source_path"))
    each = entries.join(counts, "source_path", "left").select("source_path", "n_rows", "_values", F.posexplode(named).alias("pos", "_column"))
    return each.select(
        "source_path",
        "pos",
        F.col("_column.name").alias("column_name"),
        F.col("_column.type").alias("column_type"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.get("_values", F.col("pos")), F.lit(0)).cast("long").alias("n_values"),
    )


def read_copy(spark: SparkSession, target: str, source_path: str) -> DataFrame:
    """The staged copy of one entry, with exactly its columns."""
    entry = spark.read.parquet(target).where(F.col("source_path") == source_path).first()
    if entry is None:
        raise FileNotFoundError(source_path)
    folder = f"{target.rstrip('/')}/{entry.folder}"
    if not entry.n_rows:
        return spark.read.parquet(folder)
    rows = spark.read.option("basePath", folder).parquet(folder)
    origin = rows.columns[-1]
    return rows.where(F.col(quoted(origin)) == source_path).drop(origin)
