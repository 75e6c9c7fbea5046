"""Conversations as a trie of shared beginnings, and what is saved by working each shared turn out only once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripline.llm.text import whole
from tripline.session import bounded_broadcast, checkpointed

# Turns that one row holds together; a longer conversation has several rows.
BAND_TURNS = 1024
# Turns of a shard, about: as much of the trie as is encoded at once.
SHARD_TURNS = 250_000
NO_ENDS = hashlib.sha256().hexdigest()

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
BELOW = [f"below_{c}" for c in SUMS[1:]]
NODES = T.StructType(
    [
        *[T.StructField(c, T.LongType()) for c in ("depth", "conv_id", "parent_conv_id", *SUMS)],
        T.StructField("ends_sha256", T.StringType()),
        T.StructField("root", T.BinaryType()),  # set for nodes of depth 0 and 1
        # set for nodes that several shards hold a part of; their children have it as parent
        T.StructField("node", T.BinaryType()),
        T.StructField("parent", T.BinaryType()),
        T.StructField("shard", T.LongType()),
        T.StructField("ends", T.StringType()),
    ]
)


def digested_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per turn: conv_id, turn, ``digest`` of role and text (null ones are empty) and ``size``, the text's UTF-8 bytes."""
    role_size = F.octet_length(whole(role)).cast("string")
    digest = F.unhex(F.md5(F.concat(role_size, F.lit(" "), whole(role), whole(text))))
    size = F.octet_length(whole(text)).cast("long")
    return turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), digest.alias("digest"), size.alias("size"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 0 in ``place``: by turn, null first, then by digest.

    All turns are sorted together over many tasks, so a conversation of any length
    is spread out; of each task, only its first and last conversation are
    gathered, to go on counting where the task before has stopped.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    rows = turns.where("conv_id IS NOT NULL").drop("place").repartitionByRange(*order).sortWithinPartitions(*order)
    columns, schema = rows.columns, T.StructType([*rows.schema.fields, T.StructField("place", T.LongType())])
    rows = checkpointed(rows.withColumn("_part", F.spark_partition_id()))
    counts = rows.groupBy("_part", "conv_id").agg(F.count("*").alias("n"))
    ends = counts.groupBy("_part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "n")).alias("last"))
    before: dict[int, int] = {}
    open_id, open_count = None, 0
    for part, first, (last, n) in ends.orderBy("_part").collect():
        before[part] = open_count if first == open_id else 0
        open_id, open_count = last, n + (before[part] if first == last else 0)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            if last_id is None:
                last_id, count = ids[0], before[batch.column("_part")[0].as_py()]
            places = np.arange(len(ids), dtype=np.int64)
            starts = np.flatnonzero(np.diff(ids, prepend=last_id))
            known = starts[0] if len(starts) else len(ids)
            places[:known] += count
            places[known:] -= np.repeat(starts, np.diff(starts, append=len(ids)))
            last_id, count = ids[-1], int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(places)], names=[*columns, "place"])

    return rows.mapInArrow(number, schema)


class Parentheses:
    """A forest as balanced parentheses: 1 opens a node, 0 closes it, children stand inside their parent.

    The excess, which is the number of open nodes at each place, is kept with its minimum and
    maximum over blocks of 2, 4, 8 ... places. They show which blocks reach a
    wanted excess, so ``close`` passes over all others.
    """

    def __init__(self, closed: np.ndarray, opened: np.ndarray):
        """Before each path, ``closed`` nodes end and then ``opened`` ones begin; what is open at last is closed."""
        runs = np.append(np.stack([closed, opened], axis=1).ravel(), opened.sum() - closed.sum())
        self.bits = np.repeat(np.arange(len(runs)) % 2, runs).astype(np.int8)
        excess = np.cumsum(2 * self.bits - 1, dtype=np.int32)
        padding = (1 << max(int(len(excess) - 1).bit_length(), 1)) - len(excess)
        limits = np.iinfo(np.int32)
        self.least = [np.concatenate([excess, np.full(padding, limits.max, np.int32)])]
        self.most = [np.concatenate([excess, np.full(padding, limits.min, np.int32)])]
        while len(self.least[-1]) > 1:
            self.least.append(np.minimum(self.least[-1][::2], self.least[-1][1::2]))
            self.most.append(np.maximum(self.most[-1][::2], self.most[-1][1::2]))
        self.opens = np.flatnonzero(self.bits)

    def close(self, places: np.ndarray) -> np.ndarray:
        """The place that closes each node opened at ``places``: the next one whose excess is one less."""
        wanted = self.least[0][places] - 1
        block, found, level = places + 1, np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        waiting = np.arange(len(places))
        for k, (low, high) in enumerate(zip(self.least, self.most)):  # up, to a block on the right that reaches the excess
            here = block[waiting]
            reaches = (low[here] <= wanted[waiting]) & (wanted[waiting] <= high[here])
            found[waiting[reaches]], level[waiting[reaches]] = here[reaches], k
            waiting = waiting[~reaches]
            if not len(waiting):
                break
            block[waiting] = (block[waiting] + 1) >> 1
        for k in range(int(level.max(initial=0)), 0, -1):  # and down again, to the first place in it
            deep = np.flatnonzero(level >= k)
            left = 2 * found[deep]
            found[deep] = left + (self.least[k - 1][left] > wanted[deep])
        return found

    def leaf_pairs(self) -> np.ndarray:
        """For each node, whether it closes right after it opens."""
        return self.bits[self.opens + 1] == 0


def parents(level: np.ndarray) -> np.ndarray:
    """For each node in order, the last one before it that is one level higher; -1 at level 0."""
    m = len(level)
    by_level = np.argsort(level, kind="stable")
    found = np.searchsorted(level[by_level] * m + by_level, (level - 1) * m + np.arange(m)) - 1
    return np.where(level > 0, by_level[np.maximum(found, 0)], -1)


def least_between(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` in each range, none of which is empty."""
    out, power = np.empty(len(begin), values.dtype), np.frexp(end - begin)[1] - 1
    for k in range(int(power.max(initial=-1)) + 1):
        mine = np.flatnonzero(power == k)
        out[mine] = np.minimum(values[begin[mine]], values[end[mine] - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many digests two paths share from the start on."""
    n = min(len(a), len(b))
    differ = np.flatnonzero((a[:n] != b[:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


def as_path(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


class Shard:
    """Neighbouring conversations, ordered by their turns."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        path = rows.column("path").combine_chunks()
        offsets = path.offsets.to_numpy().astype(np.int64)
        self.starts, self.lengths = offsets[:-1] - offsets[0], np.diff(offsets)
        self.digests = as_path(path.flatten().to_pylist())
        self.sizes = rows.column("sizes").combine_chunks().flatten().to_numpy()
        self.conv_ids = rows.column("conv_id").to_numpy()
        self.goes_on = rows.column("goes_on").to_numpy().astype(bool)
        self.below = [rows.column(c).to_numpy() for c in BELOW]

    def path(self, row: int) -> np.ndarray:
        return self.digests[self.starts[row] :][: self.lengths[row]]

    def shared_with_last(self) -> np.ndarray:
        """For each path, how many digests it shares with the one before from the start on."""
        shared, depth = np.zeros(len(self.lengths), np.int64), 0
        alive = np.arange(1, len(self.lengths))
        while len(alive):
            alive = alive[np.minimum(self.lengths[alive], self.lengths[alive - 1]) > depth]
            alike = self.digests[self.starts[alive] + depth] == self.digests[self.starts[alive - 1] + depth]
            alive, depth = alive[alike.all(axis=1)], depth + 1
            shared[alive] = depth
        return shared

    def nodes(self, number: int, earlier: np.ndarray, later: np.ndarray) -> pa.RecordBatch:
        """All nodes of the shard (see NODES).

        A node that the path ``earlier``, just before the shard, or ``later``, just
        after it, goes through is split. Its row has the shard's part of it; the
        parts of all shards add up to the whole, as each node, child and leaf is counted in one shard only.
        """
        shared = self.shared_with_last()
        opened = self.lengths - shared
        tree = Parentheses(np.concatenate([[0], self.lengths[:-1] - shared[1:]]), opened)
        m = len(tree.opens)
        row = np.repeat(np.arange(len(opened)), opened)  # the first path through each node
        level = np.arange(m) - np.repeat(np.cumsum(opened) - opened, opened) + shared[row]
        after = np.arange(m) + (tree.close(tree.opens) - tree.opens + 1) // 2  # the node that follows each subtree
        last_node = np.cumsum(opened) - 1  # where each path ends
        rows_before = np.concatenate([[0], np.cumsum(np.bincount(last_node, minlength=m))])
        first_row, row_after = rows_before[:-1], rows_before[after]
        parent = parents(level)

        names: dict[int, bytes] = {}
        begun_before = (row == 0) & (level < common_start(self.path(0), earlier))
        for node in np.flatnonzero(begun_before).tolist():
            names[node] = self._name(0, level[node])
        reached, node = common_start(self.path(-1), later), m - 1
        while node >= 0:
            if level[node] < reached:
                names[node] = self._name(-1, level[node])
            node = int(parent[node])

        leaf = tree.leaf_pairs()
        leaf[m - 1] &= reached < self.lengths[-1]  # else the next shard has children of it, or its last copy
        leaves, last_row = np.flatnonzero(leaf), row_after[leaf] - 1
        children, n_leaves, saved = np.zeros((3, m), np.int64)
        for values, below, alone in zip((children, n_leaves, saved), self.below, (0, 1, 0)):
            values[leaves] = np.where(self.goes_on[last_row], below[last_row], alone)
        children += np.bincount(parent[~begun_before & (parent >= 0)], minlength=m)
        n_convs = row_after - first_row
        saved += (n_convs - ~begun_before) * self.sizes[self.starts[row] + level]
        n_leaves, saved = (x[after] - x[:-1] for x in (np.append(0, np.cumsum(v)) for v in (n_leaves, saved)))

        digests, ends = [NO_ENDS] * m, [None] * m
        for node, ids in self._ends(last_node):
            if node in names:
                ends[node] = ids
            else:
                digests[node] = hashlib.sha256(ids.encode()).hexdigest()
        roots = [None] * m
        for node in np.flatnonzero(level <= 1).tolist():
            roots[node] = self.digests[self.starts[row[node]]].tobytes()
        least = least_between(self.conv_ids, first_row, row_after)
        above = [names.get(p) for p in parent.tolist()]
        known = np.array([p is None for p in above]) & (parent >= 0)
        columns = [level, least, pa.array(least[parent], mask=~known), n_convs, children, n_leaves, saved]
        columns += [digests, roots, [names.get(i) for i in range(m)], above, np.full(m, number), ends]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) if not isinstance(x, pa.Array) else x for x, f in zip(columns, ARROW_NODES)], schema=ARROW_NODES)

    def _name(self, row: int, level: int) -> bytes:
        return hashlib.blake2b(self.path(row)[: level + 1].tobytes(), digest_size=16).digest()

    def _ends(self, last_node: np.ndarray) -> Iterator[tuple[int, str]]:
        """Each node that conversations end at, with their ids in ascending order."""
        rows = np.flatnonzero(~self.goes_on)
        cuts = np.flatnonzero(np.diff(last_node[rows], prepend=-1))
        ids = list(map(str, self.conv_ids[rows].tolist()))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(rows)]):
            yield int(last_node[rows[a]]), ",".join(ids[a:b])


ARROW_NODES = to_arrow_schema(NODES)


def _trie_parts(rows: DataFrame) -> DataFrame:
    """Nodes of each shard of ``rows``: path, sizes, conv_id, goes_on, and (BELOW) what comes after the end of a path that goes on.

    The rows are sorted over many tasks. Of the last path of each task and the first of the next one,
    only the beginning that they share is gathered.
    """
    order = ["path", "goes_on", "conv_id"]
    rows = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()))
    by_part = Window.orderBy("_part")

    def shared(a: Column, b: Column) -> Column:
        differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(b.isNotNull(), F.slice(a, F.lit(1), F.when(differ > 0, differ - 1).otherwise(F.size(a)).cast("int")))

    ends = rows.groupBy("_part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ends = ends.select("_part", shared(F.col("low"), F.lag("high").over(by_part)), shared(F.col("high"), F.lead("low").over(by_part)))
    neighbours = {part: (left or [], right or []) for part, left, right in ends.collect()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        turns = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if not waiting:
                part = batch.column("_part")[0].as_py()
                earlier, number = as_path(neighbours[part][0]), part << 32
            elif turns >= SHARD_TURNS:
                shard = Shard(waiting)
                yield shard.nodes(number, earlier, Shard([batch.slice(0, 1)]).path(0))
                earlier, number, waiting, turns = shard.path(-1).copy(), number + 1, [], 0
            waiting.append(batch)
            turns += len(batch.column("path").flatten())
        if waiting:
            yield Shard(waiting).nodes(number, earlier, as_path(neighbours[part][1]))

    return rows.mapInArrow(run, NODES)


def _merged(parts: DataFrame) -> DataFrame:
    """One row for each node that several shards hold a part of; the ids of conversations that end there pass by in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                part = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ends = part.pop("ends")
                if node is None or part["node"] != node["node"]:
                    if node:
                        done.append(node | {"ends_sha256": digest.hexdigest()})
                    node, digest, comma = part, hashlib.sha256(), ""
                else:
                    node |= {c: node[c] + part[c] for c in SUMS} | {"conv_id": min(node["conv_id"], part["conv_id"])}
                if ends is not None:
                    digest.update((comma + ends).encode())
                    comma = ","
            if done:
                yield pa.RecordBatch.from_pylist(done, ARROW_NODES)
        if node:
            yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], ARROW_NODES)

    split = parts.where("node IS NOT NULL")
    return split.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(run, NODES)


def _bands(turns: DataFrame, also: DataFrame | None) -> DataFrame:
    """Up to BAND_TURNS turns a row: conv_id, band, path, sizes, next_root and goes_on.

    A path begins with the root that its turns hang on: a digest of all turns of the
    bands before. ``next_root`` is that of the next band, which the conversation may have (``goes_on``) or not.
    """
    placed = numbered_turns(turns.select("conv_id", "turn", "digest", "size"))
    band = F.floor(F.col("place") / BAND_TURNS).cast("int").alias("band")
    bands = placed.groupBy("conv_id", band).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "size"))).alias("turns"))
    bands = bands.select("conv_id", "band", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))
    if also is not None:
        silent = also.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(bands.select("conv_id"), "conv_id", "left_anti")
        bands = bands.unionByName(silent.selectExpr("conv_id", "0 AS band", "CAST(array() AS array<binary>) AS path", "CAST(array() AS array<bigint>) AS sizes"))
    by_band = Window.partitionBy("conv_id").orderBy("band")

    def root(last: int) -> Column:
        until = by_band.rowsBetween(Window.unboundedPreceding, last)
        halves = [F.coalesce(F.bit_xor(F.xxhash64(F.lit(k), "band", "path")).over(until), F.lit(0)) for k in range(2)]
        return F.unhex(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in halves]))

    bands = bands.select("*", root(-1).alias("root"), root(0).alias("next_root"), F.lead("band").over(by_band).isNotNull().alias("goes_on"))
    path, sizes = F.concat(F.array("root"), "path"), F.concat(F.array(F.lit(0).cast("long")), "sizes")
    return checkpointed(bands.select("conv_id", "band", path.alias("path"), sizes.alias("sizes"), "next_root", "goes_on"))


def conversation_trie(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, digest, size; see ``digested_turns``).

    A node of depth d stands for the same d first turns; its members are the
    conversations that begin with them. The root has depth 0 and no text.

    - depth
    - conv_id, parent_conv_id: the smallest member of the node and of its parent (null for the root)
    - n_convs, n_children: members, and different next turns
    - n_leaves: nodes without children in its subtree, itself included
    - saved_tokens: what is saved in its subtree if the last turn of each node is
      worked out once instead of for each member (a turn has ``size`` tokens)
    - ends_sha256: SHA-256 of the ids of the members that end here, ascending, joined by commas

    ``also`` names conversations (conv_id) that may have no turns, and then end at the
    root. Ids are whole numbers; turns without one are left out. Repeated rows
    are repeated turns. No conversations give no rows.

    The conversations are sorted by their turns over many tasks. Each shard encodes its part of the trie as
    balanced parentheses; the lines of nodes that run through neighbouring shards are added up
    afterwards. Conversations of more than BAND_TURNS turns are worked out in bands, the last one first.
    """
    bands = _bands(turns, also)
    found = below = None
    for band in range(bands.agg(F.max("band")).first()[0] or 0, -1, -1):
        rows = bands.where(F.col("band") == band)
        if below is None:
            rows = rows.select("*", *[F.lit(0).cast("long").alias(c) for c in BELOW])
        else:
            rows = rows.join(bounded_broadcast(below), F.col("next_root") == F.col("_root"), "left").fillna(0, BELOW)
        parts = checkpointed(_trie_parts(rows.select("path", "sizes", "conv_id", "goes_on", *BELOW)))
        merged = checkpointed(_merged(parts))
        upper = merged.select(F.col("node").alias("_parent"), F.col("conv_id").alias("_least"))
        nodes = parts.where("node IS NULL").unionByName(merged)
        nodes = nodes.join(bounded_broadcast(upper), F.col("parent") == F.col("_parent"), "left")
        below = nodes.where("depth = 0").select(F.col("root").alias("_root"), *[F.col(c).alias(b) for c, b in zip(SUMS[1:], BELOW)])
        if band:  # its roots are nodes of the band before, which has all of their members
            ends = bands.where((F.col("band") == band - 1) & (F.size("path") > BAND_TURNS)).groupBy("next_root").agg(F.min("conv_id").alias("_first"))
            nodes = nodes.where("depth > 0").join(bounded_broadcast(ends), F.col("root") == F.col("next_root"), "left")
            nodes = nodes.withColumn("parent_conv_id", F.coalesce("_first", "parent_conv_id"))
        depth, parent = F.col("depth") + band * BAND_TURNS, F.coalesce("parent_conv_id", "_least")
        nodes = nodes.select("conv_id", depth.alias("depth"), parent.alias("parent_conv_id"), *SUMS, "ends_sha256")
        found = nodes if found is None else found.unionByName(nodes)
    return found
