"""Turn raw documents into a mixed, deduplicated corpus of SentencePiece ids.

Each stage takes the session, the documents that the stage before has left, and the
folder of the tables, and returns documents again; the last returns ids in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import line_dedup, mixing, pieces, quality_rules, queries, similarity_join
from tripline.llm.text import whole
from tripline.session import bounded_broadcast, checkpointed, scratch_dir
from tripline.sources.tables import read_table


def keep_sound_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the fixed rule or a proven cutoff rejects."""
    # only measures are stored, under id and digest: a copy of the texts would take as much room as the table
    docs = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("digest")))
    measured = checkpointed(quality_rules.text_measures(docs.select("_key", "doc_id", "text")).drop("text"))
    judged = quality_rules.reject_poor(measured, read_table(spark, root, "labels"))
    return docs.join(bounded_broadcast(judged.where("NOT kept").select("_key").distinct()), "_key", "left_anti").drop("_key")


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the shortened text."""
    out = line_dedup.drop_common_lines(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that near copies link, keep the one with the smallest id, whether or not ids are missing or repeated."""
    return similarity_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the corpus."""
    weight, draw = mixing.size_weight(F.octet_length(whole("text"))), mixing.random_draw(F.xxhash64("doc_id", "text"))
    sized = docs.select("source", mixing.word_count(whole("text")).alias("size"), weight.alias("weight"), draw.alias("draw"))
    plan = mixing.mixing_plan(checkpointed(sized))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "source", weight.alias("weight"), draw.alias("draw"))
    mixed = mixing.with_copies(rows, plan, "source", F.col("weight"), F.col("draw")).where("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace texts by the ids of a varied segmentation that decodes to the very text; copies of a document get different ones."""
    return pieces.with_pieces(docs, queries.tokenizer_path(queries.PIECE_MODEL), keep=["doc_id", "lang", "source"], vary_copies=True)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("piece_ids", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written below the checkpoint folder and read again."""
    folder = scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
