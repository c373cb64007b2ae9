"""Long pages, odd markup, missing tables and interrupted writes, with expected values by hand."""

import json
import os

from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import markup, urls
from trawl.operators import index, wire
from trawl.plans import crawl_jobs
from trawl.streaming.change_log import ChangeLog


LONG = 21_000_000


def _message(spark, **fields):
    value = json.dumps(fields).encode()
    row = (b"k", value, "crawl-results", 0, 1, None)
    return spark.createDataFrame([row], schemas.MESSAGE)


def _filled(messages):
    """The messages with a very long text, made on the executors, in place of LONG."""
    parts = F.split(F.col("value").cast("string"), "LONG")
    return messages.withColumn("value", F.concat(parts[0], F.repeat(F.lit("x"), LONG), parts[1]).cast("binary"))


def _decoded(messages):
    return wire.decode_results(messages).select(
        "status", F.length("content").alias("n"), "discovered_urls", F.length("corrupt").alias("bad")).first()


def test_very_long_results_follow_the_same_rules(spark):
    fields = {"source_url": "http://a.test/", "status": "Success", "discovered_urls": ["http://b.test/"]}
    row = _decoded(_filled(_message(spark, content="LONG", **fields)))
    assert tuple(row) == ("Success", LONG, ["http://b.test/"], None)
    row = _decoded(_filled(_message(spark, content={"a": "LONG"}, **fields)))
    assert row.status is None and row.bad > LONG
    ignored = _decoded(_filled(_message(spark, content="c", extra="LONG", **fields)))
    assert tuple(ignored) == ("Success", 1, ["http://b.test/"], None)


def test_references_in_attributes_stay_as_written():
    page = '<a href="/p?x=1&copy=2&section=4&timestamp=5&amp;y=6">t</a><a href=/q?a=1&lt>u</a>'
    assert markup.anchor_hrefs(page) == ["/p?x=1&copy=2&section=4&timestamp=5&y=6", "/q?a=1<"]


def test_self_closed_raw_elements_and_short_comments():
    assert markup.anchor_hrefs('<script/><a href="/x">in</a></script><a href="/y">out</a>') == ["/y"]
    assert markup.anchor_hrefs('<title/><a href="/x">in</a></title><a href="/y">out</a>') == ["/y"]
    assert markup.anchor_hrefs('<!--><a href="/x">a</a><!-- b --!><a href="/y">c</a>') == ["/x", "/y"]
    assert markup.title_and_text("<body><script/>code</script>one<!-->two<!-- no --!>three")[1] == "onetwothree"


def test_origin_has_no_credentials(spark):
    row = spark.range(1).select(urls.url_origin(F.lit("https://u:p@a.test/private")).alias("o")).first()
    assert row.o == "https://a.test"


def _folder(spark, scratch, **tables):
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_page_table_is_created_if_missing(spark, scratch):
    ok = _message(spark, source_url="http://a.test/", status="Success", content="c", discovered_urls=[])
    folder = _folder(spark, scratch, result_queue=ok)
    for job in (crawl_jobs.upsert_pages, crawl_jobs.store_results):
        assert [r.source_url for r in job(spark, folder).collect()] == ["http://a.test/"]


def test_change_log_keeps_the_newest_rows_through_replays_and_compaction(spark, scratch):
    log = ChangeLog(spark, f"{scratch}/log", "url string, at int", lambda rows: rows.groupBy("url").agg(F.max("at").alias("at")))
    batch = lambda *rows: spark.createDataFrame(rows, "url string, at int")
    read = lambda: {r.url: r.at for r in log.read().collect()}
    assert read() == {}
    log.start_from(batch(("a", 0), ("b", 0)))
    log.append(batch(("a", 5)), 0)
    log.append(batch(("a", 3), ("c", 1)), 1)
    assert read() == {"a": 5, "b": 0, "c": 1}
    log.compact(2)
    log.append(batch(("a", 3), ("c", 1)), 1)  # a replay of a batch that the base covers
    log.append(batch(("b", 9)), 2)
    assert read() == {"a": 5, "b": 9, "c": 1}
    assert sorted(os.listdir(f"{scratch}/log/log")) == ["batch=0", "batch=1", "batch=2"]
