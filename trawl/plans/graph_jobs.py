"""Link-graph and authority jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import graph
from trawl.plans.common import decoded_results, edges_of, table
from trawl.session import materialize, work_path


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return edges_of(decoded_results(spark, folder))


def link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Page-level edges, written as the edge table."""
    out = work_path(spark, "link_graph")
    _edges(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree of every URL in the link graph."""
    return graph.link_degrees(_edges(spark, folder))


def host_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Links between different hosts with link and page counts."""
    return graph.host_link_graph(_edges(spark, folder))


def host_outlink_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per host of the web-page table: pages, edges and distinct targets."""
    return graph.host_outlink_summary(table(spark, folder, "pages"))


def page_authority(spark: SparkSession, folder: str, iterations: int = 10,
                   tol: float | None = None) -> tuple[DataFrame, int]:
    """PageRank of the page link graph and the number of steps applied."""
    edges = materialize(_edges(spark, folder))
    return graph.pagerank(graph.graph_nodes(edges), edges, 0.85, iterations, tol)


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85, ten steps) of every page of the link graph."""
    ranks, _ = page_authority(spark, folder)
    return ranks.select(F.col("id").alias("url"), "authority")


def pagerank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank iterated until the L1 change is below 1e-10."""
    ranks, steps = page_authority(spark, folder, iterations=200, tol=1e-10)
    return ranks.select(F.col("id").alias("url"), "authority",
                        F.lit(steps).cast("int").alias("iterations"))


def host_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (twenty steps) over the graph of links between hosts."""
    hosts = materialize(graph.host_link_graph(_edges(spark, folder)).select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst")))
    ranks, _ = graph.pagerank(graph.graph_nodes(hosts), hosts, 0.85, 20)
    return ranks.select(F.col("id").alias("host"), "authority")


def top_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred URLs with the most distinct linking pages."""
    return graph.top_linked_pages(_edges(spark, folder), 100)


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled pages that no other crawled page links to."""
    decoded = decoded_results(spark, folder)
    sources = graph.success_sources(decoded)
    return graph.orphan_pages(sources, graph.link_graph(sources))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links from live pages to targets whose latest fetch failed."""
    return graph.broken_links(table(spark, folder, "fetch_snapshot"))


def dangling_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets never fetched, with their in-link counts."""
    return graph.dangling_targets(table(spark, folder, "fetch_snapshot"))
