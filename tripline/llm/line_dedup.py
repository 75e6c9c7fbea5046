"""Drop lines that many documents share, such as menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.text import lower_ascii, strip_space, whole
from tripline.session import bounded_broadcast, checkpointed


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same: case of A-Z and outer white space don't matter."""
    return lower_ascii(strip_space(line))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line whose key stands in at least ``min_docs`` documents, from all of them.

    Lines are split at ``\\n`` and the others stay in their order, joined by
    ``\\n``. Returns the input's columns with ``text`` shortened, plus
    ``n_lines`` (before dropping) and ``n_dropped``; input columns with these two
    names are replaced. Each row is a document, so a repeated row counts again. A
    null text is one empty line and comes back as an empty string. Lines
    without characters other than white space are never dropped.

    Lines are compared by a 64-bit hash. Only hashes and positions are shuffled
    for counting, added up before the shuffle, so a line that all documents
    share costs one row per task; the texts move once, to meet the positions of
    their dropped lines.
    """
    lines = F.split(whole(text), "\n")
    row = [F.col(doc_id).alias("_id"), F.xxhash64(whole(text)).alias("_digest")]
    hashes = F.transform(
        lines, lambda x: F.when(line_key(x) != "", F.xxhash64(line_key(x)))
    )
    common = (
        docs.select(F.explode(F.array_distinct(hashes)).alias("_line"))
        .where("_line IS NOT NULL")
        .groupBy("_line")
        .agg(F.count("*").alias("_docs"))
        .where(F.col("_docs") >= min_docs)
    )
    dropped = (
        docs.select(*row, F.posexplode(hashes).alias("_pos", "_line"))
        .join(bounded_broadcast(checkpointed(common)), "_line")
        .groupBy("_id", "_digest")
        .agg(F.collect_set("_pos").alias("_dropped"))
    )
    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    out = docs.select(*kept_columns, F.xxhash64(whole(text)).alias("_own_digest"))
    out = out.join(dropped, out[doc_id].eqNullSafe(F.col("_id")) & (F.col("_own_digest") == F.col("_digest")), "left")
    out = out.select(
        *kept_columns,
        F.split(whole(text), "\n").alias("_lines"),
        F.coalesce("_dropped", F.array().cast("array<int>")).alias("_dropped"),
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    left = F.array_join(F.transform(positions, lambda i: F.get("_lines", i)), "\n")
    return out.select(
        *[left.alias(text) if c == text else F.col(c) for c in kept_columns],
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_dropped").cast("long").alias("n_dropped"),
    )
