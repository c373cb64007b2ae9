"""From crawled documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm import bpe, language_id, near_duplicates, secret_scan, source_mix
from trawl.llm.common import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents show."""
    # Packed, so that columns of any name come through.
    packed = docs.select("text", F.struct("*").alias("row"))
    return language_id.identify(packed, language_id.train(docs)).where("lang_accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(*docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their secrets masked and ``n_chars`` brought up to date."""
    clean = secret_scan.redacted(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.length("text").cast(kind))
    return clean


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return source_mix.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("secrets", masked_secrets),
    ("mixture", weighted_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is stored before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
