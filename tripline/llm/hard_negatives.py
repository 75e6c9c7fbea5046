"""Find hard negatives: vectors of another class that come close to an anchor, but not as close as its own class."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.session import checkpointed

# Rows that are searched together, and anchors that search them in one task.
BLOCK_ROWS, GROUP_ANCHORS = 4096, 16384
# Dimensions that are read between two looks at the bounds.
STRIDE = 8

# Says which candidates can still be in the result, from the least and the greatest score that each can reach.
Judge = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block:
    """Vectors stored by dimension, ordered by label."""

    def __init__(self, rows: pa.Table, scale: float, width: int):
        labels = rows.column("label").to_numpy()
        order = np.argsort(labels, kind="stable")
        self.labels, self.ids = labels[order], rows.column("vec_id").to_numpy()[order]
        self.columns = np.ascontiguousarray(scaled(rows, scale, width)[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def search(self, anchor: np.ndarray, candidates: np.ndarray, judge: Judge) -> tuple[np.ndarray, np.ndarray]:
        """Candidates (places in the block) that ``judge`` leaves over, and their exact scores.

        The anchor's largest components are read first. What the dimensions still
        to be read can add lies between the sums of their least and greatest products in
        this block; as it shrinks, more and more candidates drop out.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        rest_low, rest_high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(candidates), self.columns.dtype)
        whole = len(candidates) == len(self.ids)
        for done, dimension in enumerate(order, 1):
            column = self.columns[dimension]
            scores += (column if whole else column[candidates]) * anchor[dimension]
            if done % STRIDE == 0 or done == len(order):
                stay = judge(scores + rest_low[done], scores + rest_high[done])
                if not stay.all():
                    candidates, scores, whole = candidates[stay], scores[stay], False
                if not len(candidates):
                    break
        return candidates, scores


def scaled(rows: pa.Table, scale: float, width: int) -> np.ndarray:
    """Vectors as whole numbers, floor(scale * component); shorter ones end in zeros."""
    vectors = rows.column("vector").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    return out


def exact_type(anchors: np.ndarray, rows: np.ndarray) -> type:
    """The smallest floating-point type that holds all sums of products exactly."""
    most = (np.abs(anchors).max(axis=0, initial=0) * np.abs(rows).max(axis=0, initial=0)).sum()
    return np.float32 if most < 2**24 else np.float64


def among_best(count: int) -> Judge:
    """Leave out candidates which ``count`` others surely surpass."""

    def judge(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= count:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -count)[-count]

    return judge


def among_best_between(windows: list[tuple[int, int]], count: int) -> Judge:
    """Leave out candidates which lie outside all ``windows`` of scores, or which ``count`` others inside surely surpass."""

    def judge(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for low, high in windows:
            possible = (least <= high) & (most >= low)
            inside = least[possible & (least >= low) & (most <= high)]
            if len(inside) > count:
                possible &= most >= np.partition(inside, -count)[-count]
            stay |= possible
        return stay

    return judge


def best_first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` places by falling score; the smaller id goes first where scores are equal."""
    return np.lexsort((ids, -scores))[:count]


MATCH = T.StructType([T.StructField(c, T.LongType()) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


def _searched(anchors: DataFrame, rows: DataFrame, blocks: int, find: Callable[[Block, dict, np.ndarray], Iterator[tuple]], scale: float, width: int) -> DataFrame:
    """What ``find`` yields for each anchor in each block of rows; every group of anchors meets every block once."""
    groups = F.sequence(F.lit(0), F.lit(-(-anchors.count() // GROUP_ANCHORS) - 1))
    group = F.pmod(F.xxhash64("vec_id"), F.size(groups)).cast("int")
    # under new aliases, as Spark mixes up columns that both sides have from one table
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    rows = rows.select("*", F.explode(groups).alias("group"))

    def run(some: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if some.num_rows and block.num_rows:
            vectors, searched = scaled(some, scale, width), Block(block, scale, width)
            kind = exact_type(vectors, searched.columns.T)
            for name in ("columns", "low", "high"):
                setattr(searched, name, getattr(searched, name).astype(kind))
            for anchor, vector in zip(some.drop_columns(["vector"]).to_pylist(), vectors.astype(kind)):
                found += find(searched, anchor, vector)
        columns = list(zip(*found)) or [[]] * len(MATCH)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(MATCH.names, columns)})

    return anchors.groupBy("group", "block").cogroup(rows.groupBy("group", "block")).applyInArrow(run, MATCH)


def _first(matches: DataFrame, by: list[str], count: int) -> DataFrame:
    """The ``count`` best matches of each, with their ``rank`` from 1."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its positives, the ``negatives`` best rows of another label within a window of scores.

    ``rows`` has vec_id, label and vector; ``is_anchor`` is a condition on vec_id. A score is the inner product of two
    vectors, whose components are scaled and rounded down. An anchor's positives are the best other
    rows of its label. A negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's. Smaller ids go first where scores are equal. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a positive without such negatives has no row.

    Rows without an id, label or vector, and those with a component that is null or not finite, take no part. Of rows with the same id
    the one with the smallest label and vector counts. Shorter vectors end in zeros. Scores are exact up to 2^53.

    Every anchor is compared with all rows, in blocks. Each block is read dimension by dimension,
    and left as soon as bounds on the rest of the score settle the result (``Block.search``).
    """
    known = F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").where(F.col("vec_id").isNotNull() & known)
    rows = checkpointed(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*"))
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(-(-count // BLOCK_ROWS), 1)
    anchors, rows = rows.where(is_anchor), rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def nearest(block: Block, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        begin, end = np.searchsorted(block.labels, [anchor["label"], anchor["label"] + 1])
        own = np.arange(begin, end)
        found, scores = block.search(vector, own[block.ids[own] != anchor["vec_id"]], among_best(positives))
        for i in best_first(block.ids[found], scores, positives):
            yield anchor["vec_id"], None, None, int(block.ids[found[i]]), int(scores[i])

    def between(block: Block, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        windows = [(-(-least_percent * p["score"] // 100), most_percent * p["score"] // 100) for p in anchor["positives"]]
        others = np.flatnonzero(block.labels != anchor["label"])
        found, scores = block.search(vector, others, among_best_between(windows, negatives))
        for positive, (low, high) in zip(anchor["positives"], windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for i in inside[best_first(block.ids[found[inside]], scores[inside], negatives)]:
                yield anchor["vec_id"], positive["vec_id"], positive["score"], int(block.ids[found[i]]), int(scores[i])

    near = _first(_searched(anchors, rows, blocks, nearest, scale, width), ["anchor_id"], positives)
    near = checkpointed(near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    asking = checkpointed(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    found = _first(_searched(asking, rows, blocks, between, scale, width), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
