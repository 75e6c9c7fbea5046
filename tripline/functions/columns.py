"""Column expressions: date parts, path pieces and link clean-up.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.trips import MONTHLY_FILE_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(ts: str | Column) -> list[Column]:
    """Integer year, month and day of month of a timestamp, as stored (no zone shift)."""
    t = _col(ts)
    return [F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day")]


def pickup_date(ts: str | Column = "pickup_datetime") -> Column:
    """Calendar date of a ``timestamp_ntz`` as stored."""
    return F.to_date(_col(ts))


def positive_flag(c: str | Column) -> Column:
    """1 where the value is strictly positive, else NULL (so ``count`` counts positives)."""
    return F.when(_col(c) > 0, F.lit(1))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when the denominator is 0 or either side is NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d)


def wait_seconds(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with fractions kept; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / 1e6


def file_name(path: str | Column) -> Column:
    """The text after the last '/' of a path or URL (the whole text if it has none)."""
    return F.substring_index(_col(path), "/", -1)


def strip_unicode_space(c: str | Column) -> Column:
    """Strip surrounding Unicode white space (tabs, newlines, no-break spaces), as ``str.strip`` does."""
    return F.regexp_replace(_col(c), r"^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$", "")


def landing_path(root: str, link: str | Column) -> Column:
    """Target path of a link inside a landing folder: root, '/', then the link's file name."""
    return F.concat(F.lit(root.rstrip("/") + "/"), file_name(link))


def rebase_path(path: str | Column, old_root: str, new_root: str) -> Column:
    """Replace a leading ``old_root`` prefix by ``new_root``; NULL when the path is not under it.

    Only the prefix changes, so text such as 'raw' inside 'crawl' is left alone.
    """
    p = _col(path)
    prefix = old_root.rstrip("/") + "/"
    return F.when(
        F.startswith(p, F.lit(prefix)),
        F.concat(F.lit(new_root.rstrip("/") + "/"), F.substring(p, len(prefix) + 1, 1 << 30)),
    )


def monthly_file_month(name: str | Column) -> Column:
    """Data month 'YYYY-MM' of a monthly trip file name, NULL for other names."""
    m = F.regexp_extract(_col(name), MONTHLY_FILE_PATTERN, 1)
    return F.when(m != "", m)


def file_month_bounds(source_file: str | Column) -> tuple[Column, Column]:
    """First instant of the month named in a source file, and of the month after it."""
    ym = F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})", 1)
    start = F.to_timestamp_ntz(F.concat(ym, F.lit("-01 00:00:00")))
    end = F.to_timestamp_ntz(F.concat(F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), 1), "yyyy-MM-dd"), F.lit(" 00:00:00")))
    return start, end
