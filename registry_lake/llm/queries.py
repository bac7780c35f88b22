"""The corpus operators applied to a folder of tables (``documents``, ``pages``, ``labels``, ``benchmark``)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import (
    alignment,
    bpe,
    decontamination,
    language,
    line_dedup,
    minhash_forest,
    ngram_join,
    quality_rules,
    secret_scan,
    toxicity,
    vector_codes,
    warc,
    weak_quality,
)
from registry_lake.llm.store import stored
from registry_lake.session import new_run_root


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def language_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, is held out of training."""
    docs = _table(spark, tables, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    learned = language.train(docs.where(~F.col("held_out")))
    return language.predict(docs.select("doc_id", "held_out", "text"), *learned).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one, or an earlier part of it, holds."""
    return line_dedup.without_repeated_lines(_table(spark, tables, "documents"))


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from heuristic labellers."""
    docs = _table(spark, tables, "documents")
    return weak_quality.score(docs.select("doc_id", "text"), weak_quality.train(docs)).select("doc_id", "quality", "good")


def benchmark_passages_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and its edits."""
    return decontamination.contaminated(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def pages_through_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to WARC archives and return what a reader of the archives finds."""
    path = new_run_root(spark, "warc")
    warc.write_warc(_table(spark, tables, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that links of 80 % common shingles connect."""
    return ngram_join.similar_documents(_table(spark, tables, "documents"))


def tokens_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text that they decode to."""
    model = bpe.vocabulary()
    coded = bpe.decoded(bpe.encoded(_table(spark, tables, "documents").select("doc_id", "text"), model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document by category, learned from the labelled ones."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, _table(spark, tables, "labels"))
    return toxicity.score(docs, chain).select("doc_id", "toxicity.*")


def documents_by_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts that quality rules look at, and their verdict, for every document."""
    judged = quality_rules.judged(_table(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets found in documents, false alarms removed."""
    return secret_scan.secrets(_table(spark, tables, "documents"))


def codes_of_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Short code of every embedding, its error, the error of all embeddings with its label, and a digest of the codebooks."""
    vectors = _table(spark, tables, "embeddings")
    codes, books = vector_codes.compressed(vectors)
    labelled = stored(codes.join(vectors.select("vec_id", "label"), "vec_id"), "codes")
    per_label = stored(labelled.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "other")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return labelled.join(per_label, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that 80 % common word pairs connect, and the one to keep of each."""
    found = minhash_forest.near_duplicates(_table(spark, tables, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def tokens_of_two_vocabularies(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    return alignment.alignment_statistics(_table(spark, tables, "documents"), alignment.vocabulary_files())
