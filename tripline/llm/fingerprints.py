"""Small fingerprints of texts that tell how much two documents share, also when one is far longer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.text import lower_ascii, whole, word_windows, words

SHINGLE_WORDS = 5
# Share of all shingle hashes that a fingerprint keeps.
KEPT_SHARE = 1 / 2
# Documents with neighbouring ids that are put in order together, about, and parts of each half of the search for a document's group.
ORDER_GROUP, CUTS = 1024, 64


def with_fingerprint(docs: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """Add ``fingerprint``: the sorted hashes of the text's distinct five-word shingles that lie below a fixed limit.

    The limit is the same for every text, so a fingerprint's length follows the
    text's, the fingerprint of two texts together is the union of theirs, and
    shares of common hashes estimate shares of common shingles. For two texts with n
    distinct shingles together, of which they share r, the standard error of that is about
    sqrt(r (1 - r) / n): at most 0.1 from 25 shingles on, and 0.025 from 400 on. The smallest hash
    always stays, so a short text has a fingerprint too. Case of A-Z doesn't
    matter. A text of fewer words is one shingle; one without words, or a null, has an empty array.
    """
    columns = [c for c in docs.columns if c != fingerprint]
    limit = -(2**63) + int(KEPT_SHARE * 2**64)
    out = docs.withColumn("_words", words(lower_ascii(whole(text))))
    out = out.withColumn("_hashes", word_windows("_words", SHINGLE_WORDS, whole_if_shorter=True))
    below = F.filter("_hashes", lambda h: h < F.lit(limit))
    least = F.filter(F.array(F.array_min("_hashes")), lambda h: h.isNotNull())
    return out.select(*columns, F.sort_array(F.array_union(below, least)).alias(fingerprint))


def resemblance(a: str, b: str) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""
    neither = (F.size(a) == 0) & (F.size(b) == 0)
    return F.when(neither, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def containment(a: str, b: str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has no words."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def merged(a: str, b: str) -> Column:
    """Fingerprint of both texts' shingles together."""
    limit = -(2**63) + int(KEPT_SHARE * 2**64)
    both = F.array_union(a, b)
    return F.sort_array(F.filter(both, lambda h: (h < F.lit(limit)) | (h == F.array_min(F.concat(a, b)))))


def as_text(fingerprint: str) -> Column:
    """The lower half of each hash as eight hexadecimal digits, all in one string."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def _order_group(docs: DataFrame, doc_id: str) -> Column:
    """A number that rises with the id, and among rows with equal ids with ``_tie``; no group holds most rows.

    Ids are cut at approximate quantiles. An id that several quantiles fall on
    has many rows, which are divided by their hash, as are those without an id.
    """
    rows = docs.count()
    groups = max(min(CUTS * CUTS, rows // ORDER_GROUP), 1)
    found = docs.agg(F.percentile_approx(doc_id, [(i + 1) / groups for i in range(groups)], 100 * groups)).first()[0] or []
    cuts = sorted(set(found))
    repeated = {c: found.count(c) for c in cuts if found.count(c) > 1}
    blocks = [cuts[i : i + CUTS] for i in range(0, len(cuts), CUTS)]

    def longs(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values]).cast("array<bigint>")

    below = lambda c: c < F.col(doc_id)
    block = F.size(F.filter(longs([b[-1] for b in blocks]), below))
    inside = F.size(F.filter(F.get(F.array(*[longs(b) for b in blocks]), block), below)) if blocks else F.lit(0)
    share = F.shiftrightunsigned(F.col("_tie").bitwiseXOR(F.lit(-(2**63))), 12) / float(2**52)
    parts = F.coalesce(F.get(longs([*repeated.values()]), F.array_position(longs([*repeated]), F.col(doc_id)).cast("int") - 1), F.lit(1))
    known = (block * CUTS + F.greatest(inside, F.lit(0)) + 1) * CUTS**2 + F.floor(share * parts)
    return F.when(F.col(doc_id).isNull(), F.floor(share * groups)).otherwise(known).cast("long")


def with_next(docs: DataFrame, columns: list[str], doc_id: str = "doc_id") -> DataFrame:
    """Add ``next_<column>``: the value in the next document by descending id; after the last comes the first.

    Ids are whole numbers, however far apart. Rows with equal ids follow each other in the order of
    their hash, null ids come last, and a single row follows itself. Neighbouring ids
    form groups that are ordered side by side; the first row of each group is
    also put at the end of the group before it. Only the id of each group's first row is gathered.
    """
    # arrays may be costly to work out, and are left out of the hash
    docs = docs.withColumn("_tie", F.xxhash64(*[c for c in columns if docs.schema[c].dataType.typeName() != "array"]))
    grouped = docs.withColumn("_group", _order_group(docs, doc_id))
    firsts = grouped.groupBy("_group").agg(F.max(F.struct(F.col(doc_id).alias("id"), F.col("_tie").alias("tie"))).alias("_first"))
    order = Window.orderBy(F.col("_group").desc())
    wrap = F.first("_group").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    lowest = F.last("_group").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select(F.coalesce(F.lag("_group").over(order), lowest).alias("_to"), wrap.alias("_from"), "_first")
    moved = grouped.join(
        F.broadcast(firsts),
        (F.col("_group") == F.col("_from")) & F.col(doc_id).eqNullSafe(F.col("_first.id")) & (F.col("_tie") == F.col("_first.tie")),
    )
    moved = moved.withColumn("_group", F.col("_to")).drop("_to", "_from", "_first").withColumn("_lent", F.lit(True))
    both = grouped.withColumn("_lent", F.lit(False)).unionByName(moved)
    window = Window.partitionBy("_group").orderBy("_lent", F.col(doc_id).desc_nulls_last(), F.col("_tie").desc())
    both = both.select("*", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
    return both.where(~F.col("_lent")).drop("_group", "_lent", "_tie")


def spliced(text: Column, other: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by as many characters from the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
