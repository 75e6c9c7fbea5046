"""Whole documents written to shards, and models that don't depend on the order of rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tripline.llm import quality_classifier, sharding
from tripline.session import scratch_dir


def test_shard_files_hold_every_document_once(spark, tables):
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet").withColumn("slot", F.lit("input"))
    docs = docs.unionAll(docs.limit(1).withColumn("doc_id", F.lit(None))).unionAll(docs.limit(3))
    folder = scratch_dir(spark, "t-shards")
    placed = sharding.write_shards(docs, sharding.rendezvous_shard("doc_id", [1.0] * 5), 5, folder, files_per_shard=3)
    given = Counter(map(repr, docs.drop("slot").collect()))
    assert Counter(map(repr, placed.drop("shard", "slot").collect())) == given
    stored, slots, shard_of = spark.read.parquet(folder), defaultdict(list), defaultdict(set)
    assert stored.count() == sum(given.values())
    assert 5 < len(stored.inputFiles()) <= 15
    for r in placed.select("doc_id", "shard", "slot").collect():
        slots[r.shard].append(r.slot)
        shard_of[r.doc_id].add(r.shard)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert all(len(v) == 1 for v in shard_of.values())


def test_no_documents_give_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.write_shards(docs, F.lit(0), 4, scratch_dir(spark, "t-shards")).isEmpty()


def test_order_of_rows_does_not_change_the_model(spark, tables):
    folder = tables("sf0.001")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    sample = quality_classifier.labelled_sample(docs.select("doc_id", "text"), labels)
    first, second = (quality_classifier.fit(sample.repartition(n).orderBy(order)) for n, order in ((3, "doc_id"), (7, F.desc("doc_id"))))
    assert np.array_equal(first[0], second[0]) and first[1] == second[1]
