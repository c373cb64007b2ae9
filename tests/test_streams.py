"""Streaming jobs equal their batch jobs across micro-batches and restarts.

Each test copies the static tables into a scratch folder, writes the streamed
table as several files in two steps, runs the stream after each step with the
same checkpoint (a stop and a restart), and compares the final output with
the batch job over the whole table.
"""

import datetime as dt
import inspect
import json
import os

import pytest
from pyspark.sql import functions as F

from trawl import schemas
from trawl.plans import crawl_jobs, graph_jobs, queue_jobs, search_jobs
from trawl.streaming import (crawl_stream, index_stream, link_stream,
                             metrics_stream, store_stream)

STATIC = ["url_queue", "fetch_snapshot", "result_queue", "crawled_pages", "seen_urls",
          "robots_txt", "seed_list", "search_log", "queue_log"]


def _stage(spark, source, scratch, streamed):
    """Copy static tables; return a function that appends the next slice of
    the streamed table."""
    for name in STATIC:
        if name != streamed:
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/tables/{name}.parquet")
    whole = spark.read.parquet(f"{source}/{streamed}.parquet").withColumn(
        "__slice", (F.rand(11) * 3).cast("int")).cache()
    slices = iter([[0, 1], [2]])

    def add_next():
        part = whole.where(F.col("__slice").isin(next(slices))).drop("__slice")
        part.repartition(3).write.mode("append").parquet(f"{scratch}/tables/{streamed}.parquet")

    return add_next


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _run_twice(spark, scratch, streamed, sf001, job):
    add_next = _stage(spark, sf001, scratch, streamed)
    add_next()
    job(spark, f"{scratch}/tables", root=f"{scratch}/job", max_files_per_trigger=1)
    add_next()
    return job(spark, f"{scratch}/tables", root=f"{scratch}/job", max_files_per_trigger=1)


def test_crawl_stream_equals_batch(spark, sf001, scratch):
    got = _run_twice(spark, scratch, "url_queue", sf001, crawl_stream.crawl_queue_stream)
    want = crawl_jobs.crawl_queue_batch(spark, sf001)
    cols = ["key", "queue_partition", "queue_offset", "value"]
    norm = lambda rows: sorted((k, p, o, json.dumps(json.loads(v), sort_keys=True))
                               for k, p, o, v in rows)
    assert norm(_rows(got, cols)) == norm(_rows(want, cols))


def test_store_stream_equals_batch(spark, sf001, scratch):
    got = _run_twice(spark, scratch, "result_queue", sf001, store_stream.store_results_stream)
    want = crawl_jobs.store_results(spark, sf001)
    cols = ["source_url", "content", "http_status_code", "fetched_at", "seq"]
    assert _rows(got, cols) == _rows(want, cols)


def test_link_stream_equals_batch(spark, sf001, scratch):
    got = _run_twice(spark, scratch, "result_queue", sf001, link_stream.link_graph_stream)
    assert _rows(got, ["src", "dst"]) == _rows(graph_jobs.link_graph(spark, sf001), ["src", "dst"])


def test_newest_result_takes_back_links(spark, scratch):
    # Made-up results, one file each, that arrive out of order.
    def result(at, url, links, status="Success"):
        value = json.dumps({"source_url": url, "status": status, "content": None, "discovered_urls": links})
        when = dt.datetime(2026, 3, 1, at, tzinfo=dt.timezone.utc)
        row = (None, value.encode(), "crawl-results", 0, at, when)
        spark.createDataFrame([row], schemas.MESSAGE).coalesce(1).write.mode("append").parquet(
            f"{scratch}/tables/result_queue.parquet")

    def edges():
        got = link_stream.link_graph_stream(spark, f"{scratch}/tables", root=f"{scratch}/job", compact_every=2,
                                            max_files_per_trigger=1)
        return {(r.src[-1], r.dst[-1]) for r in got.collect()}

    a, b, c, x = (f"http://h.test/{k}" for k in "abcx")
    result(5, a, [b, c, "mailto:q@h.test"])
    result(5, b, [b])
    assert edges() == {("a", "b"), ("a", "c"), ("b", "b")}
    result(6, a, [c])
    assert edges() == {("a", "c"), ("b", "b")}
    result(4, a, [x])  # late and older
    assert edges() == {("a", "c"), ("b", "b")}
    result(9, a, [], {"HttpError": 410})
    assert edges() == {("b", "b")}
    result(8, a, [x])  # older than the failure
    assert edges() == {("b", "b")}
    result(10, a, [a])
    assert edges() == {("a", "a"), ("b", "b")}


def test_queue_stream_equals_batch(spark, sf001, scratch):
    got = _run_twice(spark, scratch, "queue_log", sf001, metrics_stream.queue_throughput_stream)
    want = queue_jobs.queue_metrics(spark, sf001)
    cols = ["topic", "window_start", "produced", "consumed", "lag"]
    assert _rows(got, cols) == _rows(want, cols)


def test_index_stream_equals_rebuild(spark, sf001, scratch):
    got = _run_twice(spark, scratch, "result_queue", sf001, index_stream.index_results_stream)
    want = search_jobs.build_search_index(spark, sf001)
    cols = ["term", "doc_id", "tf", "dl"]
    assert _rows(got, cols) == _rows(want, cols)


def test_status_rates_stream_counts_each_message_once(spark, sf001, scratch):
    got = _run_twice(spark, scratch, "result_queue", sf001,
                     metrics_stream.crawl_status_rates_stream)
    decoded = crawl_jobs.decode_results(spark, sf001).dropDuplicates(
        ["queue_partition", "queue_offset"])
    want = decoded.groupBy(F.window("enqueued_at", "10 minutes").start.alias("window_start")).agg(
        F.count("*").alias("n"))
    total = {r.window_start: r.n for r in want.collect()}
    for r in got.collect():
        assert r.n_success + r.n_http_error + r.n_fetch_error + r.n_corrupt == total[r.window_start]
    assert len(total) == got.count()


def test_replaying_every_batch_leaves_the_page_table_unchanged(spark, sf001, scratch):
    add_next = _stage(spark, sf001, scratch, "result_queue")
    add_next()
    add_next()
    tables = f"{scratch}/tables"
    first = store_stream.store_results_stream(spark, tables, root=f"{scratch}/job",
                                              max_files_per_trigger=2)
    cols = ["source_url", "content", "http_status_code", "fetched_at", "seq"]
    before = _rows(first, cols)
    replayed = store_stream.store_results_stream(spark, tables, root=f"{scratch}/job", max_files_per_trigger=1,
                                                 checkpoint=f"{scratch}/second-checkpoint")
    assert _rows(replayed, cols) == before == _rows(crawl_jobs.store_results(spark, sf001), cols)


def test_small_files_share_a_batch(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/queue_log.parquet")
    log.repartition(4).write.parquet(f"{scratch}/tables/queue_log.parquet")
    metrics_stream.queue_throughput_stream(spark, f"{scratch}/tables", root=f"{scratch}/job")
    assert [f for f in os.listdir(f"{scratch}/job/checkpoint/commits") if f.isdigit()] == ["0"]


@pytest.mark.parametrize("job", [
    metrics_stream.queue_throughput_stream,
    metrics_stream.crawl_status_rates_stream,
    index_stream.index_results_stream,
    crawl_stream.crawl_queue_stream,
    link_stream.link_graph_stream,
])
def test_batches_are_bounded_by_bytes_unless_files_are_asked_for(job):
    assert inspect.signature(job).parameters["max_files_per_trigger"].default is None
