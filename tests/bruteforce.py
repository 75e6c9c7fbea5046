"""Independent expectations computed with PyArrow alone, one landed entry at a time."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tripline.trips import TRIP_COLUMNS


def raw_entries(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "raw_files.parquet")).to_pylist()


def footer(content: bytes):
    """The decoded footer metadata, or None when the entry is not a complete Parquet file."""
    if len(content) < 12 or content[:4] != b"PAR1" or content[-4:] != b"PAR1":
        return None
    try:
        return pq.read_metadata(pa.BufferReader(content))
    except Exception:
        return None


def staged_rows(folder: str, entries: list[dict] | None = None) -> list[tuple]:
    """Every row of every readable entry, columns matched ignoring case, in contract order."""
    out = []
    for e in raw_entries(folder) if entries is None else entries:
        if footer(e["content"]) is None:
            continue
        table = pq.read_table(pa.BufferReader(e["content"]))
        lower = {name.lower(): name for name in table.column_names}
        for row in table.to_pylist():
            values = []
            for c in TRIP_COLUMNS:
                v = row.get(lower.get(c.lower())) if c.lower() in lower else None
                if c in ("airport_fee", "trip_miles") and isinstance(v, int):
                    v = float(v)
                if c == "wav_match_flag" and v is not None and not isinstance(v, str):
                    v = str(v)
                values.append(v)
            out.append((e["path"], *values))
    return out
