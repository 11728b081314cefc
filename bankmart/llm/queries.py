"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder of ``<name>.parquet`` tables and reports, for
every row, what its operator decided; texts are reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.byte_bpe import decode_documents, encode_documents
from bankmart.llm.decontamination import find_benchmark_text
from bankmart.llm.license_scan import find_licenses
from bankmart.llm.maxscore import nearest_vectors
from bankmart.llm.minhash_dedup import near_duplicate_groups
from bankmart.llm.mixing import plan_mix
from bankmart.llm.quality_neighbours import fit, score_documents
from bankmart.llm.quality_rules import clean_lines
from bankmart.llm.sharding import assign_shards
from bankmart.llm.substring_dedup import remove_repeated_passages
from bankmart.llm.suffix_dedup import remove_repeated_strings

#: White space between words that is more, or other, than one space.
WIDE_GAP = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _joined_words() -> Column:
    """The text's words joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WIDE_GAP, " "))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that fifty-word passages of earlier documents already cover, per document."""
    cleaned = remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(_joined_words(), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the token ids and of the bytes they decode to."""
    encoded = encode_documents(_documents(spark, folder).select("doc_id", "text")).drop("text")
    return decode_documents(encoded).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards whose numbers of documents differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes inside 400-byte strings that occur elsewhere, per document."""
    cleaned = remove_repeated_strings(_documents(spark, folder), keep_first=False)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(_documents(spark, folder))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0)).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether line cleaning keeps it."""
    return clean_lines(_documents(spark, folder).select("doc_id", "text")).drop("text")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents, with line and score."""
    return find_licenses(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    plan = plan_mix(_documents(spark, folder).select("doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_benchmark_text(_documents(spark, folder).select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
