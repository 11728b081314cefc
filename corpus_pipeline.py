"""Turn a table of raw documents into a tokenized training corpus.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")   # holds documents.parquet

Each stage works on all that the stage before it kept. Its result is written to the shared
work folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.byte_bpe import encode_documents
from bankmart.llm.minhash_dedup import drop_near_duplicates
from bankmart.llm.mixing import mix_sources
from bankmart.llm.quality_rules import clean_lines
from bankmart.llm.substring_dedup import remove_repeated_passages
from bankmart.session import materialize


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns given, with ``n_chars`` brought up to date where it is one of them."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are not running text, and documents that are poor or lose half of theirs."""
    return _with_length(clean_lines(docs).where("kept"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of fifty words and more that an earlier document has."""
    return _with_length(remove_repeated_passages(docs), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; ``intact`` tells whether they decode to its text."""
    return encode_documents(docs, check=True).select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "intact")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
