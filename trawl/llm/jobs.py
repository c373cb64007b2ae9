"""Jobs over a folder of tables: each applies one operator to all rows of its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm import (bpe, importance, language_id, lattice_links, learned_partitions, main_text,
                       metric_tree, near_duplicates, secret_scan, source_mix, toxicity, url_rules)
from trawl.llm.common import fold, table


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without what surrounds it."""
    found = main_text.main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, exactly."""
    return metric_tree.exact_top_k(table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return source_mix.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by given rules or mined token combinations."""
    return url_rules.judge_urls(table(spark, folder, "pages"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of the fixed patterns' spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    counts = [_count("base", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"))


def document_redactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets masked."""
    return secret_scan.redacted(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is never learned from."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(fold("doc_id", 4) != 2))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return language_id.identify(docs.select("doc_id", "text", held_out), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of three is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    lexicon = toxicity.train(docs, labels)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return toxicity.score_toxicity(docs.select("doc_id", "text", held_out), lexicon).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), length=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one, by cosine."""
    return learned_partitions.nearest(table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    return bpe.encode_texts(table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95, with each vector's number of links."""
    return lattice_links.near_duplicates(table(spark, folder, "embeddings"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like those of ``benchmark``."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
