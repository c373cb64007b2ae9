"""Live fetching with functions that stand in for the web."""

import os
from collections import Counter

from pyspark.sql import functions as F

from trawl.operators import crawl, live
from trawl.plans import crawl_jobs


def test_rehearsal_equals_the_archive(spark, sf001):
    got = Counter(map(tuple, crawl_jobs.fetch_live_archive(spark, sf001).collect()))
    assert got == Counter(map(tuple, crawl_jobs.fetch_pages(spark, sf001).collect()))


def _asked(spark):
    urls = [(i, f"http://{'hot' if i % 3 else 'h%d' % i}.test/{i % 7}") for i in range(60)]
    rows = spark.createDataFrame([*urls, (60, "not a url"), (61, "mailto:a@a.test")], "id long, source_url string")
    return crawl.normalize_urls(rows)


def test_each_message_makes_one_request_even_if_it_fails(spark, scratch):
    log = os.path.join(scratch, "requests")

    def fetch(request):
        with open(log, "a") as out:
            out.write(request["url"] + "\n")
        if request["url"].endswith("/3"):
            raise TimeoutError("too slow")
        return 200, "body of " + request["url"]

    fetched = live.fetch_requests(_asked(spark), fetch, os.path.join(scratch, "responses"), run_length=5)
    rows = {r.id: r for r in fetched.collect()}
    fetched.count()
    asked = {r.id: r.url for r in _asked(spark).collect()}
    with open(log) as lines:
        assert Counter(lines.read().split()) == Counter(url for url in asked.values() if url)
    assert set(rows) == set(range(62)) and rows[3].error == "Request error: too slow" and rows[3].body is None
    assert rows[60].error.startswith("URL parsing error: ") and rows[61].http_status_code == 200
    assert all(r.body == "body of " + r.url for r in rows.values() if r.error is None)


def test_requests_of_a_host_are_spaced(spark):
    planned = live.scheduled(_asked(spark), delay_s=2.0, run_length=5).withColumn("task", F.spark_partition_id())
    by_host = {}
    for r in planned.where("host IS NOT NULL").collect():
        by_host.setdefault(r.host, []).append((r.offset_s, r.task))
    for starts in by_host.values():
        assert sorted(s for s, _ in starts) == [2.0 * i for i in range(len(starts))]
    assert len({task for _, task in by_host["hot.test"]}) > 1


def test_waiting_holds_a_request_until_its_start():
    import time
    begin = time.time()
    live.waiting(lambda request: (200, ""), begin)({"offset_s": 0.2})
    assert time.time() >= begin + 0.2
