"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes what the one before kept. Its result is written as Parquet below
`spark.checkpoint.dir` and read again, so a lost executor never undoes a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.byte_bpe import encode_documents, load_tokenizer, tokenizer_file
from tripmart.llm.common import read_table, write_and_read
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.quality_rules import keep_good_documents
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.source_mix import mix_documents


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Copies of documents in training order, by the target weights of their sources."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the characters that each token covers, with its place in the training order.

    The mix is stored in that order, but files are read in any. So `shard` has the number of a
    document's file, and `place` its row there: sorted by both, the documents are in training order.
    """
    shard = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("shard")
    placed = F.struct("doc_id", shard, F.col("_metadata.row_index").alias("place")).alias("doc_id")
    tokenizer = load_tokenizer(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(docs.select(placed, "text"), tokenizer).select("doc_id.*", "token_ids", "starts", "ends")


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
