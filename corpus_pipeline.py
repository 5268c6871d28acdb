"""Prepare a corpus for training: judge, group, cut, redact and pack its documents.

Each stage reads what the one before it wrote, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import near_duplicates, packing, quality_rules, repeated_passages, secrets
from touchline.llm.jobs import tokenizer_file
from touchline.sources.workspace import new_run_folder

#: Words of a passage that may occur only once. Passages of 50 words are found even where a word at each end is joined to its surroundings.
PASSAGE = 48


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality_rules.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.judge_quality(docs, model).where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the least id in each group of near duplicates, once if it is repeated.

    Documents without an id belong to no group and stay.
    """
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of PASSAGE words and more that occur more than once; documents left without text go."""
    cut = repeated_passages.remove_repeated_passages(docs, length=PASSAGE, words=True)
    # A cut may split a character; its remains go too.
    whole = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.size("removed") > 0, whole).otherwise(F.col("text"))
    return cut.withColumn("text", text).where(F.length("text") > 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    found = secrets.find_secrets(docs)
    return found.withColumn("text", secrets.redact(F.col("text"), F.col("spans"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens; every piece has its tokens and their checksum."""
    return packing.pack(packing.cut_into_pieces(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; the result is the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
