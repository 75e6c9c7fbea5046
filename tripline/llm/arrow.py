"""Run Python over the texts of a DataFrame in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows and characters that are handed over together, at most; a longer text comes alone.
PART_ROWS, PART_CHARS = 512, 2_000_000


def row_parts(batch: pa.RecordBatch, text: str, rows: int = PART_ROWS, chars: int = PART_CHARS) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most so many rows and bytes of text."""
    at = 0
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    while at < batch.num_rows:
        end, total = at + 1, lengths[at]
        while end < batch.num_rows and end - at < rows and total + lengths[end] <= chars:
            total += lengths[end]
            end += 1
        yield batch.slice(at, end - at)
        at = end


def text_parts(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batch in parts of bounded size, each with its texts; null texts are empty."""
    for part in row_parts(batch, text):
        yield part, [x or "" for x in part.column(text).to_pylist()]


def with_text_columns(
    docs: DataFrame, text: str, added: T.StructType, start: Callable[[], Callable[..., list]], keep: list[str], also: list[str] = []
) -> DataFrame:
    """Columns ``keep`` of ``docs`` and those that Python makes from the texts.

    ``start`` runs once in each task and returns the function that gets a list of
    texts, and one of values for each column of ``also``, and returns one column
    (a list or Arrow array) for each field of ``added``.
    """
    kept = [c for c in keep if c not in added.fieldNames()]
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part, texts in text_parts(batch, text):
                new = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(work(texts, *(part.column(c).to_pylist() for c in also)), types)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], *new], names=[*kept, *added.fieldNames()])

    schema = T.StructType([*[docs.schema[c] for c in kept], *added])
    return docs.select(*dict.fromkeys([*kept, text, *also])).mapInArrow(run, schema)
