"""Corpus jobs: each takes a SparkSession and the folder holding ``documents.parquet`` and
returns one row for every document (or piece of it)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    alignment,
    bpe,
    embedding_duplicates,
    fingerprints,
    fixity,
    lexical_search,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    toxicity,
)
from touchline.sources.workspace import checkpoint_root, new_run_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer, the word BPE by default, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    return bpe.encoding_digests(documents(spark, root), tokenizer_file())


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"),
    )
    placed = sharding.shard_by_bytes(rows, "size", F.col("same_text"), F.col("doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Base counts of every document and whether it is good enough to keep."""
    docs = documents(spark, root)
    model = quality_rules.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality_rules.judge_quality(docs.select("doc_id", "text"), model).drop("text")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A quarter of the ids is held out: their labels are never learned from."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, and the places of all findings."""
    found = secrets.find_secrets(documents(spark, root).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    counts = [F.size(secrets.of_kind(F.col("spans"), k)).cast("long").alias(f"n_{name}") for k, name in enumerate(secrets.PATTERNS)]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.spans_text(base).cast("binary"), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans")
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, over shingles of four words."""
    return near_duplicates.near_duplicate_groups(documents(spark, root), words=4)


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur more than once.

    ``text`` is what stays; U+FFFD stands there for the rest of a character that a cut has split.
    """
    cut = repeated_passages.remove_repeated_passages(documents(spark, root).select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document, tokenized and placed in sequences of 4096 tokens."""
    pieces = packing.cut_into_pieces(documents(spark, root), tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited version, with their likeness."""
    return fingerprints.fingerprint_versions(documents(spark, root))


def align_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common these links are in all of them."""
    return alignment.link_counts(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def search_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best match the terms of each benchmark item."""
    return lexical_search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def group_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every embedding vector among those of its label."""
    checkpoint_root(spark)
    return embedding_duplicates.embedding_groups(spark.read.parquet(f"{root}/embeddings.parquet"))


def audit_archive_copies(spark: SparkSession, root: str) -> DataFrame:
    """Write both copies of the page archive as WARC files and report the records that are damaged, missing or different."""
    folder = new_run_folder(spark, "warc")
    copies = [spark.read.parquet(f"{root}/page_{name}.parquet") for name in ("archive", "replica")]
    for name, copy in zip(("archive", "replica"), copies):
        fixity.write_warc(copy, f"{folder}/{name}")
    return fixity.audit_copies(*copies)
