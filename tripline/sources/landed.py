"""Landed files: listing, footer profiles, copies to shared storage and decoded row counts.

A landing folder is modelled as a *file table* with the columns Spark's
``binaryFile`` source produces: ``path``, ``modified_at``, ``length`` and
``content``. ``spark.read.format("binaryFile").load(folder)`` yields one
(renaming ``modificationTime`` to ``modified_at``); so does a saved listing.

Footer profiling is the hot path of every audit. The JVM slices each entry's
last bytes with built-in binary functions: the magic markers, the 4-byte footer
length, then the footer itself. Only those footer bytes, a few KB per file,
cross into Python, where PyArrow decodes them on the executors. Whole file
contents never leave the JVM for an audit.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions.columns import file_name
from tripline.sources.storage import open_listed, open_location

MAGIC = b"PAR1"

FIELD_TYPE = T.StructType(
    [
        T.StructField("column_index", T.IntegerType()),
        T.StructField("field_path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("physical_type", T.StringType()),
        T.StructField("logical_type", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("num_columns", T.IntegerType()),
        T.StructField("num_row_groups", T.IntegerType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("format_version", T.StringType()),
        T.StructField("footer_bytes", T.LongType()),
        T.StructField("schema_key", T.StringType()),
        T.StructField("fields", T.ArrayType(FIELD_TYPE)),
    ]
)


def binary_file_listing(
    spark, folder: str, glob: str | None = None, with_content: bool = True, recursive: bool = False
) -> DataFrame:
    """A file table read from a folder with Spark's ``binaryFile`` source.

    Without ``with_content`` the listing carries no bytes: Spark then reads
    only file metadata, and ``parquet_footer_profile`` fetches each file's tail
    from storage instead. ``recursive`` also lists files in nested folders
    (one per crawl, say). Spark's scans skip empty files; these are added
    from the list of names that Spark has planned the scan with, and have no
    ``modified_at``.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(folder)
    cols = ["path", F.col("modificationTime").alias("modified_at"), "length"]
    found = df.select(*cols, "content") if with_content else df.select(*cols)
    names = [(re.sub("^file:/+", "file:/", unquote(x)),) for x in df.inputFiles()]
    empty = spark.createDataFrame(names, "path string").join(df.select("path"), "path", "left_anti")
    empty = empty.withColumn("length", F.lit(0).cast("long"))
    if with_content:
        empty = empty.withColumn("content", F.lit(b""))
    return found.unionByName(empty, allowMissingColumns=True)


def file_inventory(files: DataFrame) -> DataFrame:
    """Every entry with its file name, size and time, damaged and empty ones included (content is pruned)."""
    return files.select("path", file_name("path").alias("file_name"), "length", "modified_at")


def _byte_at(content: Column, pos: Column) -> Column:
    """Unsigned value of the byte at 1-based ``pos``."""
    return F.conv(F.hex(F.substr(content, pos, F.lit(1))), 16, 10).cast("long")


def framed_as_parquet(content: str | Column = "content") -> Column:
    """True when the bytes are at least 12 long and start and end with the Parquet magic."""
    c = F.col(content) if isinstance(content, str) else content
    n = F.octet_length(c)
    magic = F.lit(bytearray(MAGIC))
    return (n >= 12) & (F.substr(c, F.lit(1), F.lit(4)) == magic) & (F.substr(c, n - 3, F.lit(4)) == magic)


def footer_slices(files: DataFrame) -> DataFrame:
    """Per entry: whether it is framed as Parquet, its stored footer length, and the footer bytes.

    All slicing is JVM-side. ``footer`` is NULL unless the entry is at least 12
    bytes, starts and ends with PAR1, and its stored footer length fits.
    """
    c = F.col("content")
    n = F.octet_length(c)
    framed = framed_as_parquet(c)
    flen = sum(_byte_at(c, n - 7 + F.lit(i)) * (1 << (8 * i)) for i in range(4))
    fits = framed & (flen > 0) & (flen <= n - 12)
    return files.select(
        "path",
        "length",
        "modified_at",
        F.when(framed, flen).alias("footer_length"),
        F.when(fits, F.substr(c, n - 7 - flen, flen)).alias("footer"),
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq

    out_schema = _arrow_profile_schema()
    for batch in batches:
        rows: list[dict] = []
        for path, flen, footer in zip(
            batch.column("path").to_pylist(),
            batch.column("footer_length").to_pylist(),
            batch.column("footer").to_pylist(),
        ):
            row = {"path": path, "ok": False, "error": None}
            if footer is None:
                row["error"] = "not framed as Parquet" if flen is None else "footer length out of range"
                rows.append(row)
                continue
            try:
                buf = MAGIC + footer + struct.pack("<I", flen) + MAGIC
                meta = pq.read_metadata(pa.BufferReader(buf))
                schema = meta.schema
                fields = []
                for i in range(meta.num_columns):
                    col = schema.column(i)
                    fields.append(
                        {
                            "column_index": i,
                            "field_path": col.path,
                            "name": col.name,
                            "physical_type": col.physical_type,
                            "logical_type": str(col.logical_type),
                        }
                    )
                row.update(
                    ok=True,
                    num_rows=meta.num_rows,
                    num_columns=meta.num_columns,
                    num_row_groups=meta.num_row_groups,
                    created_by=meta.created_by or None,
                    format_version=str(meta.format_version),
                    footer_bytes=flen,
                    schema_key=schema_key(schema),
                    fields=fields,
                )
            except Exception as exc:  # any decoding failure marks the entry unreadable
                row["error"] = f"{type(exc).__name__}: {exc}"
            rows.append(row)
        profiled = pa.RecordBatch.from_pylist(rows, schema=out_schema)
        yield pa.RecordBatch.from_arrays(
            [profiled.column("path"), batch.column("length"), batch.column("modified_at")] + profiled.columns[1:],
            schema=out_schema.insert(1, pa.field("length", pa.int64())).insert(2, batch.schema.field("modified_at")),
        )


def _row_group_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq

    moment = pa.timestamp("us")
    schema = pa.schema([("path", pa.string()), ("row_group", pa.int32()), ("num_rows", pa.int64()), ("least", moment), ("greatest", moment)])
    for batch in batches:
        rows = []
        for path, footer in zip(batch.column("path").to_pylist(), batch.column("footer").to_pylist()):
            try:
                meta = pq.read_metadata(pa.BufferReader(MAGIC + footer + struct.pack("<I", len(footer)) + MAGIC))
            except Exception:  # any decoding failure marks the entry unreadable
                continue
            places = [i for i in range(meta.num_columns) if meta.schema.column(i).path.lower() == column.lower()]
            for k in range(meta.num_row_groups):
                group = meta.row_group(k)
                found = group.column(places[0]).statistics if len(places) == 1 else None
                known = found is not None and found.has_min_max
                rows.append([path, k, group.num_rows, *((found.min, found.max) if known else (None, None))])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*rows), schema)], schema=schema)


def row_group_ranges(files: DataFrame, column: str) -> DataFrame:
    """Per row group of each readable entry: path, row_group, num_rows, and the least and greatest time in ``column``.

    They come from the footer alone, and are NULL where it doesn't record them. The column's name is matched ignoring case.
    """
    if "content" in files.columns:
        footers = footer_slices(files)
    else:
        listed = files.select("path", "length", "modified_at")
        footers = listed.mapInArrow(_read_tails, T.StructType([*listed.schema, T.StructField("footer_length", T.LongType()), T.StructField("footer", T.BinaryType())]))
    schema = "path string, row_group int, num_rows long, least timestamp_ntz, greatest timestamp_ntz"
    return footers.select("path", "footer").where("footer IS NOT NULL").mapInArrow(lambda batches: _row_group_batches(batches, column), schema)


def row_groups_between(files: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Row groups that can hold trips picked up from ``first_day`` to ``last_day``, both included; an unset side is open.

    A row group without a recorded range may hold any trip and always stays.
    """
    found = row_group_ranges(files, "pickup_datetime")
    touches = F.lit(True)
    if first_day is not None:
        touches &= F.to_date("greatest") >= F.lit(first_day)
    if last_day is not None:
        touches &= F.to_date("least") <= F.lit(last_day)
    found = found.where(F.col("least").isNull() | touches)
    return found.select("path", "row_group", "num_rows", F.col("least").alias("min_pickup"), F.col("greatest").alias("max_pickup"))


def schema_key(schema) -> str:
    """Digest of a footer schema: each leaf's path, physical and logical type, and levels, in order.

    Files with equal keys are read by Spark with the same schema, so they can share one scan.
    """
    parts = []
    for i in range(len(schema)):
        col = schema.column(i)
        parts.append(
            f"{col.path}|{col.physical_type}|{col.logical_type}|{col.converted_type}"
            f"|{col.max_definition_level}|{col.max_repetition_level}"
        )
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()


def _arrow_profile_schema() -> pa.Schema:
    field = pa.struct(
        [
            ("column_index", pa.int32()),
            ("field_path", pa.string()),
            ("name", pa.string()),
            ("physical_type", pa.string()),
            ("logical_type", pa.string()),
        ]
    )
    return pa.schema(
        [
            ("path", pa.string()),
            ("ok", pa.bool_()),
            ("error", pa.string()),
            ("num_rows", pa.int64()),
            ("num_columns", pa.int32()),
            ("num_row_groups", pa.int32()),
            ("created_by", pa.string()),
            ("format_version", pa.string()),
            ("footer_bytes", pa.int64()),
            ("schema_key", pa.string()),
            ("fields", pa.list_(field)),
        ]
    )


def _read_tails(batches: Iterator[pa.RecordBatch], first_read: int = 64 << 10) -> Iterator[pa.RecordBatch]:
    """Per listed file: fetch the head magic and the footer from storage, as ``footer_slices`` would."""
    for batch in batches:
        lengths, footers = [], []
        for path in batch.column("path").to_pylist():
            flen, footer = None, None
            try:
                filesystem, p = open_listed(path)
                with filesystem.open_input_file(p) as f:
                    size = f.size()
                    if size >= 12 and f.read_at(4, 0) == MAGIC:
                        tail = f.read_at(min(size, first_read), size - min(size, first_read))
                        if tail[-4:] == MAGIC:
                            flen = struct.unpack("<I", tail[-8:-4])[0]
                            if 0 < flen <= size - 12:
                                footer = tail[-8 - flen : -8] if flen + 8 <= len(tail) else f.read_at(flen, size - 8 - flen)
            except Exception:  # an entry that cannot be opened or read is unreadable
                flen, footer = None, None
            lengths.append(flen)
            footers.append(footer)
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("length"), batch.column("modified_at"),
             pa.array(lengths, pa.int64()), pa.array(footers, pa.binary())],
            names=["path", "length", "modified_at", "footer_length", "footer"],
        )


def _profile_from_storage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _profile_batches(_read_tails(batches))


def parquet_footer_profile(files: DataFrame) -> DataFrame:
    """One row per entry: readable or not, and the footer's counts, writer, length and leaf fields.

    An entry is readable when it is framed as Parquet and its footer decodes;
    data pages are not read. The result also carries ``file_name``, ``length``
    and ``modified_at`` from the file table, and a ``schema_key`` that is equal
    for files whose footers declare the same schema.

    With a ``content`` column the footer is sliced from it in the JVM; without
    one, each executor reads just the head magic and the footer from storage.
    """
    if "content" in files.columns:
        slices, fn = footer_slices(files), _profile_batches
    else:
        slices, fn = files.select("path", "length", "modified_at"), _profile_from_storage
    out = T.StructType(
        [PROFILE_SCHEMA["path"], slices.schema["length"], slices.schema["modified_at"]] + PROFILE_SCHEMA.fields[1:]
    )
    profile = slices.mapInArrow(fn, out)
    return profile.select(
        "path",
        file_name("path").alias("file_name"),
        "length",
        "modified_at",
        *[c for c in PROFILE_SCHEMA.fieldNames() if c != "path"],
    )


def _copy_batches(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = open_location(root)
        for batch in batches:
            out_paths, out_uris, out_bytes = [], [], []
            for path, content, folder in zip(*(batch.column(c).to_pylist() for c in ("path", "content", "folder"))):
                filesystem.create_dir(f"{base}/{folder}", recursive=True)
                name = f"{folder}/{copy_name(path, content)}"
                target = f"{base}/{name}"
                info = filesystem.get_file_info(target)
                if info.type != pafs.FileType.File or info.size != len(content):
                    # Write under an attempt-unique name, then rename, so a retried or
                    # speculative task never leaves a partial file under the final name.
                    tmp = f"{base}/{folder}/_tmp-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(tmp) as out:
                        out.write(content)
                    filesystem.move(tmp, target)
                out_paths.append(path)
                out_uris.append(f"{root.rstrip('/')}/{name}")
                out_bytes.append(len(content))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_paths, pa.string()), pa.array(out_uris, pa.string()), pa.array(out_bytes, pa.int64())],
                names=["path", "copy_path", "copy_bytes"],
            )

    return run


def copy_name(path: str, content: bytes) -> str:
    """File name of an entry's copy: a hash of its path and bytes, so an entry that has changed gets a new copy."""
    return hashlib.sha256(hashlib.sha256(content).digest() + path.encode("utf-8")).hexdigest()[:40] + ".parquet"


def land_copies(files: DataFrame, root: str, folder: str | None = None) -> DataFrame:
    """Write each entry's bytes to ``root`` (shared storage) and return (path, copy_path, copy_bytes).

    With ``folder``, the column of that name says which folder below ``root`` a copy goes to.

    Used when the file table holds bytes whose original paths are not readable
    from the cluster. Copies are idempotent: a complete copy of the same bytes
    is kept, and new ones are written under a temporary name and renamed.
    """
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("copy_path", T.StringType()),
            T.StructField("copy_bytes", T.LongType()),
        ]
    )
    into = F.col(folder) if folder else F.lit(".")
    return files.select("path", "content", into.alias("folder")).mapInArrow(_copy_batches(root), schema)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq

    for batch in batches:
        paths, counts = [], []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            n = None
            try:
                pf = pq.ParquetFile(pa.BufferReader(content))
                n = 0
                for i in range(pf.num_row_groups):
                    n += pf.read_row_group(i).num_rows
            except Exception:  # a page that fails to decode means no trustworthy count
                n = None
            paths.append(path)
            counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(counts, pa.int64())], names=["path", "decoded_rows"]
        )


def decoded_row_counts(files: DataFrame) -> DataFrame:
    """Rows actually decoded from each entry's data pages, one row group at a time; NULL if decoding fails."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("decoded_rows", T.LongType())])
    return files.select("path", "content").mapInArrow(_count_batches, schema)
