"""Link graph, degrees, PageRank and link-health reports.

The graph is built from the newest valid crawl result of each normalized
source URL.  PageRank keeps the edge table hash-partitioned by source once
and the rank table partitioned the same way, so each iteration shuffles only
the per-destination contributions (combined map-side); the dangling mass and
the convergence distance are single numbers brought to the driver per
iteration.  Lineage is cut with reliable checkpoints in the cluster's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl.session import materialize
from trawl.functions import urls
from trawl.operators import crawl, wire


def newest_results(decoded: DataFrame, with_content: bool = True) -> DataFrame:
    """Per normalized source URL, its newest valid result.

    Newest is greatest ``(enqueued_at, queue_offset, queue_partition)``.
    Returns ``url``, ``host``, ``status``, ``content``, ``discovered_urls``
    and the three columns of that order; rows whose source URL does not parse are ignored.  Without
    ``with_content`` the bodies are left out before the shuffle (``content``
    is NULL), which is all the link graph needs.
    """
    valid = crawl.normalize_urls(wire.valid_results(decoded), "source_url").where(
        F.col("url").isNotNull())
    if not with_content:
        valid = valid.withColumn("content", F.lit(None).cast("string"))
    return newest_by_url(valid.select(
        "url", "host", "status", "content", "discovered_urls", "enqueued_at", "queue_offset", "queue_partition"))


def newest_by_url(results: DataFrame) -> DataFrame:
    """The newest row of each ``url``; other columns stay together."""
    row = F.struct(*[c for c in results.columns if c != "url"])
    order = F.struct("enqueued_at", "queue_offset", "queue_partition")
    return results.groupBy("url").agg(F.max_by(row, order).alias("r")).select("url", "r.*")


def success_sources(decoded: DataFrame) -> DataFrame:
    """Pages whose newest valid result is a success (with or without links)."""
    return newest_results(decoded, with_content=False).where(F.col("status") == "Success")


def link_graph(sources: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` edges to normalized http(s) targets; self-loops kept."""
    targets = sources.select(F.col("url").alias("src"),
                             F.explode(F.array_distinct("discovered_urls")).alias("raw"))
    parsed = targets.withColumn("p", urls.normalize_url(F.col("raw")))
    return (parsed.where(F.col("p.scheme").isin("http", "https"))
                  .select("src", F.col("p.url").alias("dst"))
                  .distinct())


def host_of(url_col: str) -> F.Column:
    """Host of a normalized http(s) URL (lower case, no port)."""
    return F.regexp_extract(
        F.col(url_col), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)


def link_degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every URL on an edge (a self-loop counts in both)."""
    out_deg = edges.groupBy(F.col("src").alias("url")).agg(F.count("*").alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("url")).agg(F.count("*").alias("in_degree"))
    return (out_deg.join(in_deg, "url", "full")
                   .select("url", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                           F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def host_link_graph(edges: DataFrame) -> DataFrame:
    """Links between different hosts with their counts."""
    hosts = edges.select("src", host_of("src").alias("src_host"), host_of("dst").alias("dst_host"))
    return (hosts.where(F.col("src_host") != F.col("dst_host"))
                 .groupBy("src_host", "dst_host")
                 .agg(F.count("*").alias("n_links"),
                      F.count_distinct("src").alias("n_src_pages")))


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             iterations: int = 10, tol: float | None = None,
             partitions: int | None = None) -> tuple[DataFrame, int]:
    """PageRank over ``nodes (id)`` and ``edges (src, dst)``.

    Repeated edges, self-loops and edges with an end outside ``nodes`` are
    dropped.  Starting from ``1/N``, each step sets
    ``r'(v) = (1-d)/N + d * (sum r(u)/out(u) over u->v + D/N)`` where ``D``
    is the rank held by nodes without out-edges.  Stops after ``iterations``
    steps or, with ``tol``, once the L1 change is below it.  Returns the
    ``(id, authority)`` table and the number of steps applied.

    Nodes are numbered first, so the steps move numbers and not URLs. Edges are
    hash-partitioned by source and ranks by node, both kept persisted (edges
    sorted by source), so the edge-rank join needs no exchange and each step
    shuffles only numbers.  The ranks are checkpointed in every step: each step
    reads the last ranks twice, so a plan kept over several steps would grow as a
    power of their number.  A lost cached block of edges is recomputed from the inputs.
    """
    spark = nodes.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = materialize(nodes.select("id").distinct().withColumn(
        "node", F.monotonically_increasing_id()))
    n = names.count()
    if n == 0:
        return spark.createDataFrame([], "id string, authority double"), 0
    numbered = (edges.select("src", "dst").where(F.col("src") != F.col("dst"))
                     .join(names.select(F.col("id").alias("src"), F.col("node").alias("a")), "src")
                     .join(names.select(F.col("id").alias("dst"), F.col("node").alias("b")), "dst"))
    edges_by_src = (numbered.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
                            .repartition(n_parts, "src").sortWithinPartitions("src").persist())
    out_deg = edges_by_src.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("out"))
    ranks = (names.select("node").join(out_deg, "node", "left")
                  .select("node", F.coalesce("out", F.lit(0)).alias("out"), F.lit(1.0 / n).alias("rank"))
                  .repartition(n_parts, "node").persist())
    dangling = ranks.where(F.col("out") == 0).agg(F.sum("rank")).first()[0] or 0.0
    steps = 0
    while steps < iterations:
        contrib = (edges_by_src.join(ranks.select(F.col("node").alias("src"), "rank", "out"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") / F.col("out")).alias("c")))
        teleport = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
                    .select("node", "out", F.col("rank").alias("old"),
                            (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0)))
                            .alias("rank")))
        steps += 1
        new = materialize(new).repartition(n_parts, "node").persist()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("l1"),
                        F.sum(F.when(F.col("out") == 0, F.col("rank"))).alias("d")).first()
        ranks.unpersist()
        ranks = new
        dangling = stats["d"] or 0.0
        if tol is not None and stats["l1"] < tol:
            break
    result = materialize(ranks.join(names, "node").select("id", F.col("rank").alias("authority")))
    ranks.unpersist()
    edges_by_src.unpersist()
    return result, steps


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every URL at either end of an edge, as ``id``."""
    return (edges.select(F.col("src").alias("id"))
                 .union(edges.select(F.col("dst").alias("id"))).distinct())


def top_linked_pages(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` URLs with the most distinct linking pages (self-loops excluded)."""
    in_deg = (edges.where(F.col("src") != F.col("dst"))
                   .groupBy(F.col("dst").alias("url"))
                   .agg(F.count_distinct("src").alias("in_degree")))
    top = in_deg.orderBy(F.desc("in_degree"), F.asc("url")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("in_degree"), F.asc("url")))
         .cast("int").alias("rank"),
        "url", "in_degree")


def orphan_pages(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Crawled pages that no other crawled page links to."""
    others = edges.where(F.col("src") != F.col("dst"))
    linked = others.select(F.col("dst").alias("url")).distinct()
    out_deg = others.groupBy(F.col("src").alias("url")).agg(F.count("*").alias("out_degree"))
    return (sources.select("url", "host").join(linked, "url", "left_anti")
                   .join(out_deg, "url", "left")
                   .select("url", "host", F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def _latest_links(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest outcome per URL, distinct http(s) links of latest successes).

    Bodies are scanned once and left out of what is kept.
    """
    latest = crawl.classify_responses(crawl.latest_by_url(snapshot))
    found = materialize(crawl.collect_outlinks(latest, base="url", body="content").select(
        "url", "status", "http_status_code", "discovered_urls"))
    links = (found.select(F.col("url").alias("source_url"),
                          F.explode("discovered_urls").alias("target_url"))
                  .where(urls.is_http(F.col("target_url"))))
    return found, links


def broken_links(snapshot: DataFrame) -> DataFrame:
    """Links from latest-successful pages to targets whose latest fetch failed."""
    latest, links = _latest_links(snapshot)
    failed = latest.where(F.col("status") != "Success").select(
        F.col("url").alias("target_url"), F.col("status").alias("target_status"),
        F.when(F.col("status") == "HttpError", F.col("http_status_code")).alias("target_code"))
    return links.join(failed, "target_url").select("source_url", "target_url",
                                                   "target_status", "target_code")


def dangling_targets(snapshot: DataFrame) -> DataFrame:
    """Link targets of latest-successful pages that the archive never fetched."""
    _, links = _latest_links(snapshot)
    archived = (crawl.normalize_urls(snapshot.select(F.col("url").alias("raw")), "raw")
                .where(F.col("url").isNotNull()).select(F.col("url").alias("target_url")).distinct())
    missing = links.join(archived, "target_url", "left_anti")
    counted = missing.groupBy("target_url").agg(F.count_distinct("source_url").alias("inlinks"))
    return counted.select(F.col("target_url").alias("url"), host_of("target_url").alias("host"),
                          "inlinks")


def host_outlink_summary(pages: DataFrame) -> DataFrame:
    """Per host of the page URL: pages, distinct (page, link) edges and
    distinct link targets.

    Pages are spread over the tasks before the HTML scan, which runs once. Links are counted per
    host and target first, so a hot host is combined in many tasks.
    """
    parsed = crawl.normalize_urls(
        pages.repartition("page_id").withColumnRenamed("url", "url_raw"), "url_raw").where(F.col("url").isNotNull())
    links = crawl.collect_outlinks(parsed, base="url", body="html").select(
        "host", F.posexplode_outer("discovered_urls").alias("pos", "target"))
    targets = links.groupBy("host", "target").agg(
        F.count("target").alias("n_edges"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_pages"))
    return targets.groupBy("host").agg(
        F.sum("n_pages").alias("n_pages"), F.sum("n_edges").alias("n_edges"),
        F.count("target").alias("n_targets"))
