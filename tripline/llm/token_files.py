"""Corpora as files of token ids that take one or two bytes for most tokens."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.arrow import row_parts
from tripline.session import checkpointed
from tripline.sources.storage import open_location, write_whole

MAGIC = b"RANKTOK1"
HEADER = struct.Struct("<8sQQQQ")  # magic, documents, ids, ranked ids, bytes of values
# Ids of a block, about, and bytes after which the next file begins.
BLOCK_IDS, FILE_BYTES = 1 << 20, 64 << 20
# Words whose ids a worker remembers.
REMEMBERED_WORDS = 600_000
# Rows and bytes of text that are encoded together, at most; a longer text comes alone.
PART_ROWS, PART_BYTES = 10_000, 4_000_000
# What stands between words that go through the tokenizer together, and how many do.
BETWEEN, GROUP_WORDS = "0", 32

# Lengths of the four values that a control byte describes, two bits each.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

_tokenizers: dict[str, tuple] = {}


def encode_block(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block: each id as its rank by frequency in the block, in 1 to 4 bytes, with the lengths in bytes of their own."""
    coded = pa.array(ids).dictionary_encode()
    found, ranks = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    times = np.bincount(ranks, minlength=len(found))
    order = np.lexsort((found, -times))
    rank_of = np.empty(len(found), np.uint32)
    rank_of[order] = np.arange(len(found), dtype=np.uint32)
    values = rank_of[ranks]
    extra = (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    controls = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    controls[: len(values)] = extra
    controls = controls.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    in_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = in_bytes[np.arange(4) <= extra[:, None]]
    known = np.array([d is not None for d in doc_ids], np.uint8)
    numbers = np.array([d or 0 for d in doc_ids], "<i8")
    return b"".join(
        [HEADER.pack(MAGIC, len(doc_ids), len(ids), len(found), len(data))]
        + [x.tobytes() for x in (known, numbers, counts.astype("<u8"), found[order].astype("<u4"), controls.astype(np.uint8), data)]
    )


def decode_blocks(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, ids of each document and all ids of each block of a file."""
    at = 0

    def take(dtype: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(content, dtype, n, at)
        at += out.nbytes
        return out

    while at < len(content):
        magic, docs, n, ranked, size = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError("not a file of ranked token ids")
        at += HEADER.size
        known, numbers, counts, by_rank = take("u1", docs), take("<i8", docs), take("<u8", docs), take("<u4", ranked)
        lengths = LENGTHS[take("u1", -(-n // 4))].reshape(-1)[:n]
        data = np.concatenate([take("u1", size), np.zeros(3, np.uint8)])
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        values = data[starts].astype(np.uint32)
        for k in range(1, 4):
            longer = np.flatnonzero(lengths > k)
            values[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
        yield [int(d) if k else None for d, k in zip(numbers, known)], counts.astype(np.int64), by_rank[values]


def base_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The words in lower case (A-Z) and, apart, a stop or comma that follows a letter, or an empty string."""
    special = pc.match_substring(words, "<")  # may hold the name of a special token, which is taken as written
    words = pc.if_else(special, words, pc.ascii_lower(words))
    # up to U+00FF, a letter is still one letter after the tokenizer has normalised it
    stopped = pc.and_not(pc.match_substring_regex(words, "[a-zªµºÀ-ÖØ-öø-ÿ][.,]$"), special)
    return pc.if_else(stopped, pc.utf8_slice_codeunits(words, 0, -1), words), pc.if_else(stopped, pc.utf8_slice_codeunits(words, -1), "")


def ids_of_words(model, words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids.

    A text costs the tokenizer more than the words in it, so many words make one
    text, with a digit between them. Where the digit's id doesn't part them all, each goes alone.
    """
    mark = model.encode(BETWEEN, add_special_tokens=False).ids
    plain = [w for w in words if BETWEEN not in w]
    groups = [plain[at : at + GROUP_WORDS] for at in range(0, len(plain), GROUP_WORDS)] + [[w] for w in words if BETWEEN in w]
    for at in range(0, len(groups), 512):
        some = groups[at : at + 512]
        for group, e in zip(some, model.encode_batch_fast([f" {BETWEEN} ".join(x) for x in some], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            marks = np.flatnonzero(ids == mark[0]).tolist() if len(group) > 1 else []
            if len(marks) == len(group) - 1 and len(mark) == 1:
                data = ids.tobytes()
                yield from ((w, data[4 * a + 4 : 4 * b]) for w, a, b in zip(group, [-1, *marks], [*marks, len(ids)]))
            else:
                yield from ((w, np.array(model.encode(w, add_special_tokens=False).ids, "<u4").tobytes()) for w in group)


def word_encoder(tokenizer: str):
    """A function from texts to (number of ids of each text, all ids), for tokenizers that drop white space and never join words over it.

    The tokenizer must also ignore case and split letters from the stop or comma
    after them. Each distinct word then goes through it once, without these, for as long as the worker remembers it.
    """
    if tokenizer not in _tokenizers:
        from tokenizers import Tokenizer

        _tokenizers[tokenizer] = (Tokenizer.from_file(tokenizer), {})
    model, known = _tokenizers[tokenizer]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        distinct = words.flatten().dictionary_encode()
        bases, stops = (x.to_numpy(zero_copy_only=False).tolist() for x in base_words(distinct.dictionary))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.update(ids_of_words(model, list({*bases, *stops}.difference(known))))
        coded = [known[base] + known[stop] for base, stop in zip(bases, stops)]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<u4"))).take(distinct.indices)
        return np.diff(ids.offsets.to_numpy()[words.offsets.to_numpy()]), ids.values.to_numpy()

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending id order, each closed by ``end_id``.

    Rows with equal ids are ordered by their text's hash, null ids come first and
    null texts are empty. Spark deals the documents out by ranges of
    ids; each task writes files of about 64 MB, made of blocks that can be decoded alone. A file
    appears under its name only when complete, and a repeated task writes the same
    files again. Returns one row a file: file, part and number (their order), n_docs and n_ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        filesystem, base = open_location(folder)
        blocks: list[bytes] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        numbers: list[int | None] = []
        number, waiting, n_docs, n_ids = 0, 0, 0, 0

        def close_block() -> None:
            nonlocal waiting, n_docs, n_ids
            if numbers:
                blocks.append(encode_block(numbers, np.concatenate(counts), np.concatenate(ids)))
                n_docs, n_ids = n_docs + len(numbers), n_ids + waiting
            for x in (ids, counts, numbers):
                x.clear()
            waiting = 0

        def close_file() -> Iterator[pa.RecordBatch]:
            nonlocal number, n_docs, n_ids
            if blocks:
                name = f"part-{part:06d}-{number:06d}.ids"
                write_whole(filesystem, f"{base}/{name}", blocks)
                yield pa.RecordBatch.from_pydict({"file": [name], "part": [part], "number": [number], "n_docs": [n_docs], "n_ids": [n_ids]})
                number, n_docs, n_ids = number + 1, 0, 0
                blocks.clear()

        for batch in batches:
            for rows in row_parts(batch, "_text", PART_ROWS, PART_BYTES):
                lengths, found = encode(rows.column("_text"))
                ends = np.cumsum(lengths)
                ids.append(np.insert(found, ends, end_id).astype(np.uint32))
                counts.append(lengths + 1)
                numbers.extend(rows.column("_id").to_pylist())
                waiting += len(ids[-1])
                if waiting >= BLOCK_IDS:
                    close_block()
                    if sum(map(len, blocks)) >= FILE_BYTES:
                        yield from close_file()
        close_block()
        yield from close_file()

    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    order = [F.col("_id").asc_nulls_first(), F.xxhash64("_text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    filesystem, base = open_location(folder)
    filesystem.create_dir(base, recursive=True)
    return checkpointed(rows.mapInArrow(run, "file string, part long, number long, n_docs long, n_ids long"))


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents back from the ``files`` of ``folder``: doc_id, start (ids of all documents before), n_tokens, ids_crc32 and ids.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    Without ``with_ids`` the ids themselves stay in the tasks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                before = 0
                for numbers, counts, ids in decode_blocks(content.as_buffer()):
                    ends = np.cumsum(counts)
                    starts, data = ends - counts, ids.astype("<u4")
                    columns = {
                        "file": pa.array([name] * len(numbers)),
                        "doc_id": pa.array(numbers, pa.int64()),
                        "in_file": pa.array(before + starts),
                        "n_tokens": pa.array(counts),
                        "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                    }
                    if with_ids:
                        offsets = np.concatenate([[0], ends]).astype(np.int32)
                        columns["ids"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(data.astype(np.int64)))
                    before += int(ends[-1])
                    yield pa.RecordBatch.from_pydict(columns)

    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(F.col("file").alias("_file"), F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("_before"))
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.ids").load(folder)
    content = content.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    schema = "file string, doc_id long, in_file long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    docs = content.mapInArrow(run, schema).join(starts, F.col("file") == F.col("_file"))
    return docs.select("doc_id", (F.col("_before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
