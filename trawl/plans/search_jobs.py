"""Index and search jobs over a folder of tables.

Crawled documents are the newest successful results of each normalized URL;
their HTML is parsed once per job into title and text.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import blocks, graph, index, search
from trawl.operators.index import Index
from trawl.plans.common import crawled_documents, decoded_results, document_index, edges_of, table
from trawl.session import materialize, work_path

# Test queries for ranking the shared document corpus, by query_id.
CORPUS_QUERIES = [(1, "thing attion erble"), (2, "Thing THING"), (3, "für"),
                  (4, "qzxqzxqzx"), (5, "")]


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return crawled_documents(decoded_results(spark, folder))


def _materialized_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with parsed text, checkpointed so the HTML pass runs once."""
    return materialize(_docs(spark, folder))


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Title and visible text of each crawled document."""
    return _docs(spark, folder).select("doc_id", "title", "text")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every term occurrence of each crawled document with its position."""
    return index.tokenize(_docs(spark, folder), index.indexed_text())


def built_index(spark: SparkSession, folder: str,
                newest: DataFrame | None = None) -> tuple[DataFrame, Index]:
    """Parsed documents and their index, each table computed once."""
    if newest is None:
        docs = _materialized_docs(spark, folder)
    else:
        docs = materialize(crawled_documents(newest=newest))
    ix = document_index(docs)
    postings = materialize(ix.postings)
    return docs, Index(postings, materialize(ix.doc_stats), materialize(ix.doc_terms),
                       materialize(postings.groupBy("term").agg(
                           F.count("*").alias("df"), F.sum("tf").cast("long").alias("cf"))),
                       ix.corpus_stats)


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write postings, statistics and document metadata; return postings."""
    docs, ix = built_index(spark, folder)
    root = work_path(spark, "search_index")
    ix.write(root)
    meta = index.document_metadata(docs.join(ix.doc_stats.select("doc_id", "dl"), "doc_id"))
    meta.write.parquet(f"{root}/doc_meta")
    return spark.read.parquet(f"{root}/postings").select("term", "doc_id", "tf", "dl")


def document_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Per-document metadata written beside the index."""
    docs, ix = built_index(spark, folder)
    meta = index.document_metadata(docs.join(ix.doc_stats.select("doc_id", "dl"), "doc_id"))
    out = work_path(spark, "doc_meta")
    meta.write.parquet(out)
    return spark.read.parquet(out)


def term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and total occurrences of every indexed term."""
    _, ix = built_index(spark, folder)
    return ix.term_stats.select("term", "df", "cf")


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent terms, from a frequent-items sketch."""
    docs = _docs(spark, folder)
    return index.approx_top_terms(index.tokenize(docs, index.indexed_text()), 100)


def _page_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Segment 0: the previous page table, newest row per normalized URL."""
    from trawl.operators import crawl
    cp = table(spark, folder, "crawled_pages")
    keyed = crawl.normalize_urls(cp, "source_url").where(F.col("url").isNotNull())
    newest = keyed.groupBy("url").agg(F.max_by(
        F.struct("content", "http_status_code", "fetched_at", "host"),
        F.struct("fetched_at", "seq")).alias("r"))
    rows = newest.select(F.col("url").alias("doc_id"), "r.*")
    alive = F.col("http_status_code").between(200, 299) & F.col("content").isNotNull()
    return index.extract_text(rows.withColumn("dead", ~F.coalesce(alive, F.lit(False)))
                              .withColumn("page", F.when(~F.col("dead"), F.col("content"))),
                              "page")


def _result_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Segment 1: newest valid result per normalized URL; failures are tombstones."""
    newest = graph.newest_results(decoded_results(spark, folder))
    alive = (F.col("status") == "Success") & F.col("content").isNotNull()
    rows = newest.select(F.col("url").alias("doc_id"), "content",
                         F.col("enqueued_at").alias("fetched_at"), "host",
                         (~alive).alias("dead"))
    return index.extract_text(rows.withColumn("page", F.when(~F.col("dead"), F.col("content"))),
                              "page")


def merge_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the page-table segment with the result-topic segment and write
    the merged statistics; return the merged postings."""
    older = index.build_index(materialize(_page_versions(spark, folder)), index.indexed_text(),
                              "doc_id", segment=0, version_ts="fetched_at", tombstone=F.col("dead"))
    newer = index.build_index(materialize(_result_versions(spark, folder)), index.indexed_text(),
                              "doc_id",
                              segment=1, version_ts="fetched_at", tombstone=F.col("dead"))
    merged = index.merge_indexes(older, newer)
    # Tombstones only matter while merging.
    merged = replace(merged, doc_stats=merged.doc_stats.where(F.col("dl").isNotNull()))
    root = work_path(spark, "merged_index")
    merged.write(root)
    return spark.read.parquet(f"{root}/postings").select("term", "doc_id", "tf", "dl")


def _authority(spark: SparkSession, folder: str, newest: DataFrame | None = None) -> DataFrame:
    if newest is None:
        edges = materialize(edges_of(decoded_results(spark, folder)))
    else:
        edges = materialize(graph.link_graph(newest.where(F.col("status") == "Success")))
    ranks, _ = graph.pagerank(graph.graph_nodes(edges), edges, 0.85, 10)
    return ranks.select(F.col("id").alias("doc_id"), "authority")


def _newest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid result per page, computed once for documents and links."""
    return materialize(graph.newest_results(decoded_results(spark, folder)))


def compute_authority(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the link graph written into the document metadata."""
    newest = _newest(spark, folder)
    docs, ix = built_index(spark, folder, newest)
    root = work_path(spark, "authority")
    edges = graph.link_graph(newest.where(F.col("status") == "Success"))
    edges.write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    ranks, _ = graph.pagerank(graph.graph_nodes(edges), edges, 0.85, 10)
    meta = index.document_metadata(docs.join(ix.doc_stats.select("doc_id", "dl"), "doc_id"))
    with_auth = (meta.join(ranks.select(F.col("id").alias("doc_id"), "authority"), "doc_id", "left")
                     .withColumn("authority", F.coalesce("authority", F.lit(0.0))))
    with_auth.write.parquet(f"{root}/doc_meta")
    return spark.read.parquet(f"{root}/doc_meta").select("doc_id", "title", "fetched_at",
                                                          "authority")


def bm25(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 score of every document matching each logged query."""
    docs = materialize(_docs(spark, folder).select("doc_id", "title", "text", "fetched_at"))
    return search.bm25(document_index(docs), table(spark, folder, "search_log"))


def rank_results(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten documents per logged query by BM25 blended with authority."""
    newest = _newest(spark, folder)
    _, ix = built_index(spark, folder, newest)
    return search.rank_results(ix, table(spark, folder, "search_log"),
                               _authority(spark, folder, newest))


def build_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the index in blocks and answer every logged search from them.

    Returns the blocks without their postings. Beside them are written ``hits``, the top ten of each
    search, and ``reads``, how many of its terms' postings each distinct search had to read.
    """
    newest = _newest(spark, folder)
    _, ix = built_index(spark, folder, newest)
    authority = materialize(search.document_authority(ix, _authority(spark, folder, newest)))
    root = work_path(spark, "block_index")
    blocks.write_blocks(blocks.posting_blocks(ix, authority), f"{root}/blocks")
    written = spark.read.parquet(f"{root}/blocks")
    hits, reads = blocks.best_hits(written, table(spark, folder, "search_log"), authority)
    hits.write.parquet(f"{root}/hits")
    reads.write.parquet(f"{root}/reads")
    return written.drop("postings")


def search_tables(spark: SparkSession, folder: str) -> tuple[Index, DataFrame, DataFrame]:
    """Index, document metadata and authority for answering searches."""
    newest = _newest(spark, folder)
    docs, ix = built_index(spark, folder, newest)
    meta = index.document_metadata(docs.join(ix.doc_stats.select("doc_id", "dl"), "doc_id"))
    return ix, meta, _authority(spark, folder, newest)


def answer_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hits with URL, title and snippet for every logged search."""
    ix, meta, authority = search_tables(spark, folder)
    hits = search.search(ix, meta, table(spark, folder, "search_log"), authority)
    out = work_path(spark, "hits")
    hits.write.parquet(out)
    return spark.read.parquet(out)


def zero_hit_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Logged searches that return nothing, with the reason."""
    _, ix = built_index(spark, folder)
    return search.zero_hit_queries(ix, table(spark, folder, "search_log"))


def popular_queries(spark: SparkSession, folder: str) -> DataFrame:
    """How often each distinct term set is searched."""
    return search.popular_queries(table(spark, folder, "search_log"))


def bm25_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten documents of the shared corpus for each test query."""
    docs = table(spark, folder, "documents")
    ix = index.build_index(docs, F.col("text"), "doc_id")
    queries = spark.createDataFrame(CORPUS_QUERIES, "query_id long, query string")
    keyed = search.query_keys(queries)
    scores = search.bm25_by_key(index.for_terms(ix, search.key_terms(keyed)), keyed)
    from pyspark.sql import Window
    w = Window.partitionBy("query_key").orderBy(F.desc("bm25"), F.asc("doc_id"))
    top = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
    return (keyed.where(F.col("query_key").isNotNull()).select("query_id", "query_key")
                 .join(top, "query_key")
                 .select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "bm25"))
