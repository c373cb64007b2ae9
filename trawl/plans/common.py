"""Shared inputs of the jobs: tables of one folder and what derives from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import crawl, frontier, graph, index, wire
from trawl.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder with its fixed schema."""
    return read_table(spark, folder, name)


def decoded_results(spark: SparkSession, folder: str) -> DataFrame:
    """The result topic decoded into typed results (corrupt rows marked)."""
    return wire.decode_results(table(spark, folder, "result_queue"))


def queue_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded and normalized URL-queue messages."""
    return crawl.normalize_urls(crawl.decode_url_messages(table(spark, folder, "url_queue")))


def crawler_seen_set(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized URLs of the seen set and of the page table."""
    return frontier.seen_set((table(spark, folder, "seen_urls"), "url"),
                             (table(spark, folder, "crawled_pages"), "source_url"))


def crawled_documents(decoded: DataFrame | None = None,
                      newest: DataFrame | None = None) -> DataFrame:
    """Documents of the index: per normalized source URL the newest valid
    result, when it is a success with content.  Columns: doc_id, host,
    content, fetched_at, plus title and text from the HTML.  ``newest``
    (from ``graph.newest_results``) may be passed instead of ``decoded``."""
    if newest is None:
        newest = graph.newest_results(decoded)
    docs = newest.where((F.col("status") == "Success") & F.col("content").isNotNull())
    docs = docs.select(F.col("url").alias("doc_id"), "host", "content",
                       F.col("enqueued_at").alias("fetched_at"))
    return index.extract_text(docs, "content")


def document_index(docs: DataFrame) -> index.Index:
    """The inverted index of parsed documents (title and text)."""
    return index.build_index(docs, index.indexed_text(), "doc_id", segment=0,
                             version_ts="fetched_at")


def edges_of(decoded: DataFrame) -> DataFrame:
    """The page link graph of decoded results."""
    return graph.link_graph(graph.success_sources(decoded))
