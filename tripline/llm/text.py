"""Column expressions on text that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character, accented capitals included, stays as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def strip_space(text: Column) -> Column:
    """The text without ASCII white space at either end."""
    return F.btrim(text, F.lit(SPACE))


def words(text: Column) -> Column:
    """Runs of characters that are not ASCII white space, in order; an empty array if there are none."""
    # naming the text once has it worked out once; white space at its ends leaves empty strings, which go
    return F.array_remove(F.split(text, SPACE_RUN), "")


def word_windows(tokens: str, length: int, whole_if_shorter: bool = False) -> Column:
    """A 64-bit hash for each run of ``length`` neighbouring words of the array column ``tokens``, in order.

    Fewer words than ``length`` give an empty array, or one hash of them all
    with ``whole_if_shorter``. ``tokens`` must be a column of its own, not an
    expression, so that it isn't computed again for each window.
    """
    n = F.size(tokens)
    least = 1 if whole_if_shorter else length
    starts = F.sequence(F.lit(1), F.greatest(n - (length - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, length)))
    return F.when(n >= least, hashes).otherwise(F.array().cast("array<bigint>"))
