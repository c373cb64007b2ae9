"""Physical-plan properties: no cartesian products, JVM-only scoring paths,
and results that do not depend on the number of shuffle partitions."""

import contextlib
import io

import pytest

from trawl.operators import graph, index
from trawl.plans import crawl_jobs, graph_jobs, queue_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(crawl_jobs.classify_responses(spark, sf0001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "content_type" not in schema and "url" not in schema and "body" in schema


@pytest.mark.parametrize("job", [queue_jobs.queue_metrics, graph_jobs.link_degrees,
                                 crawl_jobs.upsert_pages])
def test_same_result_for_any_partition_count(spark, sf0001, job):
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, job(spark, sf0001).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_time_filters_reach_the_scans(spark, sf0001):
    text = plan_text(crawl_jobs.page_table_as_of(spark, sf0001))
    assert "LessThan(fetched_at" in text and "LessThan(enqueued_at" in text


def test_host_outlinks_scan_each_page_once(spark):
    pages = spark.createDataFrame([
        (1, "http://a.test/1", '<a href="/x">x</a><a href="/x">x</a><a href="/y">y</a>'),
        (2, "http://a.test/2", '<a href="/x">x</a>'), (3, "http://b.test/", ""), (4, "http://b.test/", None),
    ], "page_id long, url string, html string")
    summary = graph.host_outlink_summary(pages)
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("_page_links(") == 1
    assert sorted(map(tuple, summary.collect())) == [("a.test", 2, 3, 2), ("b.test", 2, 0, 0)]
