"""Each corpus operator applied to a folder of Parquet tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import capture_index, domain_lm, filter_audit, grid_join, merkle_manifest, phrase_index, piece_tokenizer, pu_quality, secret_scan, simhash_dedup, snapshot_collapse, suffix_dedup, toxicity
from retail_marts.llm.tables import stored


def _held_out() -> Column:
    """A fifth of all ids, by hash: nothing is learned from their labels."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_texts(spark: SparkSession, folder: str, label: str, limit: int = toxicity.LABELLED) -> DataFrame:
    """Up to ``limit`` texts of either label to learn from, chosen by hash among the ids not held out.

    The ids are chosen before the texts are read, so Spark can broadcast them.
    """
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", label)
    parts = [labels.where(F.col(label) == n).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for n in (0, 1)]
    chosen = stored(parts[0].unionAll(parts[1]).coalesce(1), "chosen")
    return _table(spark, folder, "documents").select("doc_id", "text").join(chosen, "doc_id").select("text", label)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; those from 0.5 are predicted toxic."""
    lexicon = toxicity.learn_lexicon(labelled_texts(spark, folder, "toxic"))
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), lexicon)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95."""
    return grid_join.near_vectors(_table(spark, folder, "embeddings"))


def test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is found in benchmark items, and in which."""
    marked = phrase_index.find_test_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    return marked.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest, "contaminated")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings found earlier in the corpus."""
    left = suffix_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return left.select("row.doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def maximal_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations without those that a longer one begins with."""
    return snapshot_collapse.maximal_conversations(_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through the capture index."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    _, index = capture_index.archive_pages(pages)
    return capture_index.read_captures(pages, index)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; those from 0.3 are predicted good.

    The share of good texts is estimated from the labels that are not held out.
    """
    measured = stored(pu_quality.measure_texts(_table(spark, folder, "documents")), "measures")
    labels = _table(spark, folder, "labels").where(~_held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = labels.agg(F.avg("quality")).first()[0] or 0.0
    trusted = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    model = pu_quality.fit(measured.join(trusted, "doc_id", "left"), prior)
    scored = pu_quality.score_quality(measured, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document; the model is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokenizer.encode_texts(_table(spark, folder, "documents"), model)


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled good than like all of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    model = domain_lm.fit(stored(documents.join(good, "doc_id", "left").select("text", "target"), "marked"))
    return domain_lm.score_texts(documents, model)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree over all documents, with a tree for each language, and a check of a copy of each.

    The copies of a third of the documents, chosen by a checksum of their ids, have their capitals
    lower-cased, so those that have capitals must fail.
    """
    documents = _table(spark, folder, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle_manifest.leaf_digest(*head, lowered))
    digests = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.col("lang").alias("part"), merkle_manifest.leaf_digest(*head, F.col("text")).alias("leaf"), altered.alias("copy")
    )
    return merkle_manifest.verify_copies(digests).withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in each of their 120 orders."""
    return filter_audit.audit_orders(filter_audit.count_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those of the three base kinds."""
    base = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256")
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, base), digest, listed(F.col("spans")).alias("spans"))
