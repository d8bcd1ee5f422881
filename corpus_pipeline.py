"""Clean a corpus in steps: toxic texts, near copies, repeated strings and test passages go, the rest is encoded.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read back as the next stage's ``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import phrase_index, piece_tokenizer, queries, simhash_dedup, suffix_dedup, toxicity
from retail_marts.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that score 0.5 or more for toxicity; null and empty texts stay."""
    return toxicity.keep_clean(docs, toxicity.learn_lexicon(queries.labelled_texts(spark, folder, "toxic")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every string of 100 bytes that occurs earlier, and count the characters left."""
    cut = suffix_dedup.cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return phrase_index.drop_test_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text that is left with the public model in the folder TOKENIZER_DIR names."""
    return piece_tokenizer.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("test passages", drop_test_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage reading what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "documents")
    return STAGES[-1][1](spark, docs, folder)
