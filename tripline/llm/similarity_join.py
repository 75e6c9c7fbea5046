"""Find documents that share most of their five-word shingles, and the groups they form."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tripline.llm.arrow import text_parts, with_text_columns
from tripline.llm.components import connected_components
from tripline.llm.hashing import mix, shingle_sets
from tripline.session import bounded_broadcast, checkpointed, scratch_dir

# Two texts are linked from this many hundredths of common shingles on.
LEAST_PERCENT = 80
# Shingles of one group that are compared in one task, at most, and the parts of it that small groups are put together to.
TASK_SHINGLES, TASKS_SHARE = 1_000_000, 8
# Frequent shingles are recognised in stretches of so many shingles, if so many documents of a stretch have them; the most frequent are kept.
STRETCH_SHINGLES, STRETCH_DOCS, FREQUENT = 4_000_000, 8, 1 << 18
# Parts that the documents with one frequent shingle are dealt out to.
SPLIT = 64
# Sizes of sets that are compared with each other, and the share of all shingles that is enough to find them by.
# Similar sets are always in one class together. A set of a class has more than a fifth of its shingles
# in that share, as it must, but for a chance under one in a billion.
CLASSES = ((1, 125, 1.0), (100, 625, 0.55), (500, 1 << 62, 0.33))


def needed(n):
    """Common shingles that a set of ``n`` needs with any set no larger, or with one of any size."""
    return -(-n * LEAST_PERCENT // 100)


def frequent_shingles(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The most frequent shingles of all texts, rarest first; at most 2 MB.

    They only decide in which order a text's shingles are looked at. Any order
    finds the same links, a good one finds them with fewer comparisons.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(waiting), return_counts=True)
            often = times >= STRETCH_DOCS
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often].astype(np.int64))], names=["shingle", "docs"])

        for batch in batches:
            for _, texts in text_parts(batch, text):
                waiting += shingle_sets(texts)
                if sum(map(len, waiting)) >= STRETCH_SHINGLES:
                    yield counted()
        if waiting:
            yield counted()

    counts = docs.select(text).mapInArrow(run, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    most = counts.orderBy(F.col("docs").desc(), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return most.column("shingle").to_numpy()[::-1].astype(np.int64).view(np.uint64)


SET = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.LongType()),
        T.StructField("listed", T.ArrayType(T.LongType())),
        T.StructField("surplus", T.ArrayType(T.IntegerType())),
    ]
)


def with_sets(docs: DataFrame, frequent: np.ndarray, text: str, keep: list[str]) -> DataFrame:
    """Add the size of each text's shingle set, ``node`` (a hash of the set) and ``listed``, shingles that it may be found by.

    ``listed`` has the shingles in the class's share of all. Their lowest two bits tell the class, the next one whether a
    shingle is frequent; of these there are only as many as are needed if the others are too few. It
    is null for a set that came just before, which is found by that one. ``surplus`` says for each class how many
    of them other documents may have before the set can have a similar one. An empty set has no node.
    """
    by_value = np.argsort(frequent)
    values = frequent[by_value]

    def work(texts: list[str]) -> list:
        sizes, nodes, listed, surplus = [], [], [], []
        seen = set()
        for shingles in shingle_sets(texts):
            n = len(shingles)
            sizes.append(n)
            node = int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(n)])).view(np.int64)[0]) if n else None
            nodes.append(node)
            if not n or node in seen:
                listed.append(None)
                surplus.append(None)
                continue
            seen.add(node)
            at = np.minimum(np.searchsorted(values, shingles), max(len(values) - 1, 0))
            often = values[at] == shingles if len(values) else np.zeros(n, bool)
            found, over = [], []
            for k, (least, most, share) in enumerate(CLASSES):
                over.append(0)
                if least <= n <= most:
                    inside = shingles <= np.uint64(min(int(share * 2**64), 2**64 - 1))
                    some = shingles[inside & ~often]
                    more = shingles[inside & often]
                    more = more[np.argsort(by_value[at[inside & often]])][: max(n - needed(n) + 1 - len(some), 0)]
                    found += [some & ~np.uint64(7) | np.uint64(k), more & ~np.uint64(7) | np.uint64(4 + k)]
                    over[k] = len(some) + len(more) - (n - needed(n) + 1)
            listed.append(np.concatenate(found).view(np.int64))
            surplus.append(over)
        return [sizes, nodes, listed, surplus]

    return with_text_columns(docs, text, SET, lambda: work, keep)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes such that all similar sets are joined, if not directly, by a path.

    A set with more shingles of its own than may be missing from a similar one
    has none: most texts end here. Of the others, two similar sets share one of
    their first few shingles when these are ordered by the number of documents that have
    them. Each node is tied to the smallest one with the same shingle. The nodes
    of a frequent shingle are dealt out to SPLIT parts first, whose smallest nodes are tied in turn.
    """
    often = F.col("shingle").bitwiseAND(4) > 0
    part = F.when(often, F.pmod(F.xxhash64("node"), F.lit(SPLIT)) + 1).otherwise(0).cast("short")
    listed = sets.where("listed IS NOT NULL").select("node", "surplus", F.explode("listed").alias("shingle"))
    kind = F.col("shingle").bitwiseAND(3).cast("int")
    listed = listed.select("node", F.get("surplus", kind).alias("surplus"), "shingle", part.alias("part"))
    holders = F.count("*").over(Window.partitionBy("shingle", "part"))
    shared = F.struct(often.alias("often"), F.when(often, 0).otherwise(F.col("docs")).alias("docs"), "shingle", "part")
    # only shingles that others have too are sent on; the number of a set's own ones follows from theirs
    first = (
        listed.withColumn("docs", holders)
        .where((F.col("docs") > 1) | often)
        .groupBy("node", "surplus", kind.alias("class"))
        .agg(F.sort_array(F.collect_set(shared)).alias("shared"))
        .withColumn("more", F.size("shared") - F.col("surplus"))
        .where("more > 0")
        .select("node", F.explode(F.slice("shared", F.lit(1), F.col("more"))).alias("s"))
        .select("node", "s.shingle", "s.part")
    )
    tied = first.withColumn("least", F.min("node").over(Window.partitionBy("shingle", "part")))
    tied = checkpointed(tied.select("node", "least", F.when(F.col("part") > 0, F.col("shingle")).alias("shingle")).distinct())
    heads = tied.where("shingle IS NOT NULL").select("shingle", "least").distinct()
    heads = heads.withColumn("first", F.min("least").over(Window.partitionBy("shingle")))
    both = tied.select(F.col("node").alias("a"), F.col("least").alias("b")).unionByName(heads.select(F.col("least").alias("a"), F.col("first").alias("b")))
    return both.where("a <> b").distinct()


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between ``sets`` (sorted and distinct, none empty) that join all which are similar, if not directly, by a path.

    For each set in turn, from the smallest on, an inverted index of the smaller ones is
    searched for those that stand in at least T of its shingles' lists. The longest lists are
    put aside (as many as DivideSkip's rule says), the short ones merged, and
    only sets found often enough there are looked up in the long lists by binary search.
    Sets that a path joins already aren't compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    if len(order) < 2:
        return []
    _, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owners = np.repeat(np.arange(len(order)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    entries = tokens[by_token] * len(order) + owners[by_token]  # sorted by token, then by set
    lists = owners[by_token]
    begins = np.searchsorted(tokens[by_token], np.arange(tokens.max() + 1))
    earlier = np.empty(len(tokens), np.int64)  # sets before this one in the token's list
    earlier[by_token] = np.arange(len(tokens)) - begins[tokens[by_token]]
    bounds = np.cumsum(np.concatenate([[0], sizes]))
    shared = np.add.reduceat(earlier > 0, bounds[:-1])
    root = np.arange(len(order))
    out = []
    for x in np.flatnonzero(shared >= needed(sizes)):
        own, length = tokens[bounds[x] : bounds[x + 1]], earlier[bounds[x] : bounds[x + 1]]
        own, length = own[length > 0], length[length > 0]
        least = needed(int(sizes[x]))
        longest_first = np.argsort(-length, kind="stable")
        aside = min(least - 1, int(least / (0.0085 * np.log2(length.max() + 1) + 1)))
        long, short = own[longest_first[:aside]], longest_first[aside:]
        counts = length[short]
        places = np.repeat(begins[own[short]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        times = np.bincount(lists[places], minlength=x)
        # what sets of both sizes must have in common to be similar
        least_common = LEAST_PERCENT * (sizes[: len(times)] + sizes[x])
        left = np.flatnonzero((times > 0) & ((100 + LEAST_PERCENT) * (times + aside) >= least_common))
        left = left[np.argsort(-times[left], kind="stable")]
        _, first = np.unique(root[left], return_index=True)
        at_once = 16
        while len(left):
            # the likeliest of each group first; the others, more and more at once, only if it isn't similar
            now = left[first]
            common = times[now].copy()
            if len(long):
                wanted = (long[:, None] * len(order) + now[None, :]).ravel()
                at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
                common += (entries[at] == wanted).reshape(len(long), -1).sum(axis=0)
            similar = now[(100 + LEAST_PERCENT) * common >= least_common[now]]
            left = np.delete(left, first)
            if len(similar):
                groups, one_of_each = np.unique(root[similar], return_index=True)
                out += [(order[x], order[y]) for y in similar[one_of_each]]
                root[np.isin(root, groups)] = root[x]
                left = left[root[left] != root[x]]
            first = np.arange(min(at_once, len(left)))
            at_once *= 2
    return out


LINK = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def _links_within(rows: DataFrame) -> DataFrame:
    """Links between the texts of each ``task``."""

    def run(table: pa.Table) -> pa.Table:
        nodes, texts, at = [], [], 0
        sets: list[np.ndarray] = []
        node_column, text_column = table.column("node").to_pylist(), table.column("text")
        first = {n: i for i, n in reversed(list(enumerate(node_column)))}
        for at in range(0, len(node_column), 256):
            picked = [i for i in range(at, min(at + 256, len(node_column))) if first[node_column[i]] == i]
            texts = [text_column[i].as_py() for i in picked]
            nodes += [node_column[i] for i in picked]
            sets += shingle_sets(texts)
        links = linked_sets(sets)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())})

    return rows.groupBy("task").applyInArrow(run, LINK)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (distinct five-word shingles) and ``component_id``.

    Documents are linked from 80 % common shingles on (intersection over union),
    case of A-Z aside; ``component_id`` is the smallest id that links lead to. A
    text of fewer than five words is one shingle. Null texts and those without words are linked with nothing.
    Equal ids count as one document; a null id never names a group of others.

    Equal sets are one node. Nodes that share one of their rarest shingles form
    neighbourhoods, and every similar pair lies in one. Whole neighbourhoods are
    searched in one task each, many small ones together. One too large for a task is cut into blocks:
    first the first block is compared with each, which joins nearly all of a large group of
    near copies; then the sets still outside its largest component are the queries, against all blocks.
    """
    named = _rows_with_component(docs, doc_id, text)
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    least = least.select(F.col("component").alias("_component"), "least")
    out = named.join(least, F.col("component") == F.col("_component"), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Of the rows that ``near_duplicate_groups`` links, the one with the smallest id.

    Rows are told apart by id and text: different texts under one id both stay,
    and rows without an id are grouped by their texts like all others. Texts
    without words are linked with nothing; of those only rows that repeat both id and text go.
    """
    named = _rows_with_component(docs, "doc_id", "text").withColumn("_key", F.struct("doc_id", "digest"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "_key")
    linked = named.where("component IS NOT NULL").groupBy("component").agg(F.min(order).alias("first")).select("first._key")
    first = linked.unionByName(named.where("component IS NULL").select("_key").distinct())
    # one column has both, so that Spark shuffles the texts once for the join and the repeated rows
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    rows = docs.withColumn("_key", key.cast(first.schema["_key"].dataType))
    return rows.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def _rows_with_component(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per row: ``doc_id``, ``digest`` of the text, ``n_shingles`` and ``component``, which is null for texts without words."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    folder = scratch_dir(docs.sparkSession, "shingle-sets")
    with_sets(docs, frequent_shingles(docs), "text", ["doc_id", "digest"]).write.parquet(folder)
    sets = docs.sparkSession.read.parquet(folder)

    areas = connected_components(candidate_links(sets)).select(F.col("node").alias("_node"), F.col("component").alias("area"))
    carriers = sets.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("digest", "doc_id")).alias("carrier"), F.max("n_shingles").alias("n"))
    members = checkpointed(areas.join(carriers, F.col("node") == F.col("_node")).select("node", "area", "n", "carrier"))
    weights = members.groupBy("area").agg(F.sum("n").alias("weight")).select(F.col("area").alias("_area"), "weight")
    members = checkpointed(members.join(weights, F.col("area") == F.col("_area")).drop("_area"))
    small = F.col("weight") <= TASK_SHINGLES
    tasks = 1 + TASKS_SHARE * (members.where(small).agg(F.sum("n")).first()[0] or 0) // TASK_SHINGLES
    placed = members.where(small).select("carrier", "node", F.struct(F.pmod(F.xxhash64("area"), F.lit(tasks)).alias("area"), F.lit(-1).alias("i"), F.lit(-1).alias("j")).alias("task"))
    links = checkpointed(_links_within(_with_text(placed, docs)))
    large = members.where(~small)
    if not large.isEmpty():
        links = links.unionByName(_links_in_blocks(large, docs))
    groups = connected_components(links).select(F.col("node").alias("_node"), "component")

    named = sets.select("doc_id", "digest", "n_shingles", "node").join(groups, F.col("node") == F.col("_node"), "left")
    return named.select("doc_id", "digest", "n_shingles", F.coalesce("component", "node").alias("component"))


def _with_text(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Each row's text, from the document that carries its node."""
    placed = bounded_broadcast(placed)
    same = (F.col("digest") == F.col("carrier.digest")) & docs["doc_id"].eqNullSafe(F.col("carrier.doc_id"))
    return docs.join(placed, same).select("task", "node", "text")


def _links_in_blocks(large: DataFrame, docs: DataFrame) -> DataFrame:
    """Links within areas that are too large for one task; see ``near_duplicate_groups``."""
    half = TASK_SHINGLES // 2
    blocks = F.ceil(F.col("weight") / half).cast("int")
    large = checkpointed(large.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))

    def task(i, j):
        return F.struct(F.col("area").alias("area"), i.cast("int").alias("i"), j.cast("int").alias("j")).alias("task")

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = large.withColumn("j", F.explode(F.when(F.col("block") == 0, every).otherwise(F.array("block"))))
    links = checkpointed(_links_within(_with_text(first.select("carrier", "node", task(F.lit(0), F.col("j"))), docs)))
    groups = connected_components(links).select(F.col("node").alias("_node"), "component")
    now = large.join(groups, F.col("node") == F.col("_node"), "left").withColumn("component", F.coalesce("component", "node")).drop("_node")
    now = checkpointed(now)
    main = now.groupBy("area", "component").agg(F.count("*").alias("c")).groupBy("area").agg(F.max(F.struct("c", "component")).alias("m"))
    main = main.select(F.col("area").alias("_area"), F.col("m.component").alias("main"))
    now = now.join(main, F.col("area") == F.col("_area")).drop("_area")
    outside = now.where("component <> main")
    queries = outside.groupBy("area").agg(F.ceil(F.sum("n") / half).cast("int").alias("query_blocks")).withColumnRenamed("area", "_area")
    now = now.join(queries, F.col("area") == F.col("_area"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("query_blocks"))
    asked = now.where("component <> main").withColumn("j", F.explode(every)).select("carrier", "node", task(own, F.col("j")))
    against = now.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))).select("carrier", "node", task(F.col("i"), F.col("block")))
    return links.unionByName(checkpointed(_links_within(_with_text(asked.unionByName(against), docs))))
