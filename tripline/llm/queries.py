"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds ``documents.parquet``
and, where it learns from marked documents, ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (
    fingerprints,
    licenses,
    line_dedup,
    mixing,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    sharding,
    similarity_join,
    token_files,
)
from tripline.llm.text import whole
from tripline.session import checkpointed, scratch_dir
from tripline.sources.tables import read_table

SHARDS = 24
# Files of the folder that TOKENIZER_DIR names.
PIECE_MODEL, WORD_MODEL, BYTE_RANKS = "piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
END_ID = 2


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def varied_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the ids of a varied SentencePiece segmentation, and whether they decode to the very text."""
    docs = read_table(spark, root, "documents")
    return pieces.with_pieces(docs, tokenizer_path(PIECE_MODEL), keep=["doc_id"])


def shared_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and the digest of what stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    out = line_dedup.drop_common_lines(docs, min_docs=10)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, root, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(whole("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    sized = checkpointed(sized.select("doc_id", "source", "size", mixing.size_weight(F.col("size")).alias("weight"), mixing.random_draw(F.col("key")).alias("draw")))
    out = mixing.with_copies(sized, mixing.mixing_plan(sized), "source", F.col("weight"), F.col("draw"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the measures of its text, whether the fixed rule rejects it, and the verdict of all rules."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measured = checkpointed(quality_rules.text_measures(docs).drop("text"))
    out = quality_rules.reject_poor(measured, read_table(spark, root, "labels"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Per document, read back from the shard it was written to: its shard of 24, its place there, and where it would go with one shard more."""
    docs = read_table(spark, root, "documents")
    placed = sharding.write_shards(docs, sharding.rendezvous_shard("doc_id", [1.0] * SHARDS), SHARDS, scratch_dir(spark, "shards"))
    return placed.select(
        "doc_id",
        (F.octet_length(whole("text")) + 8).cast("long").alias("size"),
        F.crc32(whole("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited copy, and how alike they and the next document's are."""
    docs = read_table(spark, root, "documents").select("doc_id", whole("text").alias("text"))
    docs = fingerprints.with_next(fingerprints.with_fingerprint(docs, "text", "print"), ["text", "print"])
    docs = docs.withColumn("edited", fingerprints.spliced(F.col("text"), F.col("next_text"))).drop("next_text")
    docs = fingerprints.with_fingerprint(docs, "edited", "edited_print")
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("print").alias("fingerprint"),
        fingerprints.as_text("edited_print").alias("edited_fingerprint"),
        fingerprints.resemblance("print", "edited_print").alias("near_edited"),
        fingerprints.resemblance("print", "next_print").alias("near_next"),
        fingerprints.containment("print", "edited_print").alias("contained_in_edited"),
        fingerprints.containment("print", "next_print").alias("contained_in_next"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per document: places of licence phrases, the licences they and longer notices name, and how sure the best is."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"), keep=["doc_id"])
    starts = F.transform("phrases", lambda p: p["word"])
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    noticed = F.transform(F.filter("spans", lambda s: s["named"]), lambda s: s["label"])
    covered = F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, noticed)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.least(covered, F.lit(1.0))).alias("score"),
        "spans",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the learned chance that its text is good; a third of all documents is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality_classifier.fit(quality_classifier.labelled_sample(docs, read_table(spark, root, "labels")))
    scored = quality_classifier.with_score(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", quality_classifier.held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of its five-word shingles and the group of near copies it belongs to."""
    return similarity_join.near_duplicate_groups(read_table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, read back from the token files written of all: where its ids start, their number and checksum."""
    folder = scratch_dir(spark, "token-files")
    files = token_files.write_token_files(read_table(spark, root, "documents"), folder, tokenizer_path(WORD_MODEL), END_ID)
    return token_files.read_token_files(spark, folder, files, with_ids=False)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: the sequence of at most 1024 tokens that it is packed into, its place there, and its checksum."""
    return packing.packed(read_table(spark, root, "documents"), tokenizer_path(BYTE_RANKS), with_ids=False)
