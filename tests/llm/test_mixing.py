"""How often documents of each size are drawn, against the chances that their weights give."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripline.llm import mixing

LENGTHS = [1, 5, 40, 300, 2500]
EACH = 40


def expected_chances(share: float) -> dict[int, float]:
    """min(1, c * weight) for each size, with c found by bisection."""
    weight = {n: round(math.log(2 + n) * 100) for n in LENGTHS}
    low, high = 0.0, 1.0
    for _ in range(100):
        c = (low + high) / 2
        low, high = (c, high) if sum(n * min(1, c * weight[n]) for n in LENGTHS) < share * sum(LENGTHS) else (low, c)
    return {n: min(1.0, low * weight[n]) for n in LENGTHS}


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_each_size_is_drawn_by_its_chance(spark, share):
    # one source for each of 100 draws, all with equal documents
    size = F.element_at(F.array(*map(F.lit, LENGTHS)), (F.col("id") % len(LENGTHS) + 1).cast("int")).cast("long")
    docs = spark.range(100 * EACH * len(LENGTHS)).select("id", F.floor(F.col("id") / (EACH * len(LENGTHS))).cast("string").alias("source"), size.alias("size"))
    docs = docs.withColumn("weight", mixing.size_weight(F.col("size"))).withColumn("draw", mixing.random_draw(F.col("id")))
    plan = mixing.mixing_plan(docs, weights=[1], total_share=share)
    mixed = mixing.with_copies(docs, plan, "source", F.col("weight"), F.col("draw"))
    got = {r["size"]: r.taken for r in mixed.groupBy("size").agg(F.avg("copies").alias("taken")).collect()}
    for n, chance in expected_chances(share).items():
        assert got[n] == pytest.approx(chance, abs=0.035), n
    totals = mixed.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    assert totals.where(F.abs(F.col("taken") - F.col("target")) > max(LENGTHS)).isEmpty()


def test_sources_without_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "a", 0), (3, "b", 7)], "id long, source string, size long")
    for rows, taken in ((docs, 1), (docs.limit(0), 0)):
        rows = rows.withColumn("weight", mixing.size_weight(F.col("size"))).withColumn("draw", mixing.random_draw(F.col("id")))
        out = mixing.with_copies(rows, mixing.mixing_plan(rows), "source", F.col("weight"), F.col("draw"))
        assert out.where("copies > 0").count() == taken
