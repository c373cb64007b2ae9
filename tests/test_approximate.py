"""Approximate queries against exact answers, and agreement of the two link paths."""

from pyspark.sql import functions as F

from trawl.operators import index
from trawl.plans import common, crawl_jobs, search_jobs


def test_distinct_urls_per_host_within_error(spark, sf001):
    got = {r.host: (r.n_messages, r.approx_urls)
           for r in crawl_jobs.approx_distinct_urls_per_host(spark, sf001).collect()}
    exact = (common.queue_urls(spark, sf001).where(F.col("host").isNotNull())
             .groupBy("host").agg(F.count("*").alias("n"), F.count_distinct("url").alias("d")))
    for r in exact.collect():
        n, approx = got[r.host]
        assert n == r.n
        if r.d <= 100:
            assert approx == r.d
        else:
            assert abs(approx - r.d) <= 0.05 * r.d
    assert len(got) == exact.count()


def test_top_terms_within_error(spark, sf001):
    got = {r.term: r.approx_cf for r in search_jobs.approx_top_terms(spark, sf001).collect()}
    tokens = index.tokenize(search_jobs._docs(spark, sf001), index.indexed_text())
    counts = {r.term: r["count"] for r in tokens.groupBy("term").count().collect()}
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert len(got) == min(100, len(counts))
    for term, approx in got.items():
        assert abs(approx - counts[term]) <= 0.001 * total
        assert counts[term] >= c100 - 0.002 * total


def test_per_link_and_per_page_resolution_agree(spark, sf001):
    per_link = crawl_jobs.resolve_links(spark, sf001).groupBy("fetch_id").agg(
        F.array_sort(F.collect_set("url")).alias("urls"))
    per_page = crawl_jobs.collect_outlinks(spark, sf001)
    joined = per_page.join(per_link, "fetch_id", "left").select(
        "fetch_id", "discovered_urls",
        F.coalesce("urls", F.array().cast("array<string>")).alias("urls"))
    assert joined.where(F.col("discovered_urls") != F.col("urls")).count() == 0
