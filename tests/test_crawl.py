"""The crawl worker: decoding, classification and one result per message."""

import datetime as dt

from pyspark.sql import functions as F

from trawl import schemas
from trawl.operators import crawl, wire

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _messages(spark, values):
    rows = [(None, v, "urls-to-crawl", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def _snapshot(spark, rows):
    full = [(i, u, T0 + dt.timedelta(seconds=i), c, None, b, e) for i, (u, c, b, e) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.FETCH_SNAPSHOT)


def test_decode_drops_null_and_invalid_utf8(spark):
    df = _messages(spark, [None, b"\xff", b"", b"not a url", b"https://a.test/"])
    got = [r.source_url for r in crawl.decode_url_messages(df).orderBy("queue_offset").collect()]
    assert got == ["", "not a url", "https://a.test/"]


def test_status_table(spark):
    snap = _snapshot(spark, [("https://a.test/ok", 200, "<a href='/x'>x</a>", None),
                             ("https://a.test/empty", 204, None, None),
                             ("https://a.test/moved", 304, "moved", None),
                             ("https://a.test/gone", 404, "<a href='/y'>y</a>", None),
                             ("https://a.test/down", None, None, "connection refused")])
    got = {r.fetch_id: (r.status, r.content, r.error)
           for r in crawl.classify_responses(snap).collect()}
    assert got[0] == ("Success", "<a href='/x'>x</a>", None)
    assert got[1] == ("Success", "", None)
    assert got[2] == ("HttpError", None, None)
    assert got[3] == ("HttpError", None, None)
    assert got[4] == ("FetchError", None, "Request error: connection refused")


def test_crawl_keeps_one_result_per_message(spark):
    snap = _snapshot(spark, [("https://a.test/", 200, "<a href='/x#f'>x</a><a href=/x>y</a>", None),
                             ("HTTPS://A.TEST/nolinks", 200, "<p>none</p>", None),
                             ("https://a.test/gone", 404, "gone", None)])
    msgs = _messages(spark, [b"https://a.test/", b"https://a.test/", b"https://a.test/nolinks",
                             b"https://a.test/gone", b"https://a.test/missing", b"", b"\xff"])
    out = crawl.crawl_pages(msgs, snap).orderBy("queue_offset").collect()
    assert len(out) == 6
    assert [r.status for r in out] == ["Success", "Success", "Success", "HttpError",
                                       "FetchError", "FetchError"]
    assert out[0].discovered_urls == ["https://a.test/x"]
    assert out[2].discovered_urls == []
    assert out[3].discovered_urls == [] and out[3].content is None and out[3].http_status_code == 404
    assert out[4].error == "Request error: not in snapshot"
    assert out[5].error.startswith("URL parsing error: ")


def test_links_resolve_against_the_requested_url(spark):
    snap = _snapshot(spark, [("https://a.test/d/p", 200,
                              '<base href="https://b.test/"><a href="q">q</a>', None)])
    msgs = _messages(spark, [b"https://a.test/d/p"])
    (row,) = crawl.crawl_pages(msgs, snap).collect()
    assert row.discovered_urls == ["https://a.test/d/q"]


def test_encoded_results_decode_to_the_same_fields(spark):
    snap = _snapshot(spark, [("https://a.test/", 200, 'x "quoted" <a href="/é">', None),
                             ("https://a.test/gone", 404, None, None),
                             ("https://a.test/down", None, None, "timed out")])
    msgs = _messages(spark, [b"https://a.test/", b"https://a.test/gone", b"https://a.test/down",
                             b"nope"])
    results = crawl.crawl_pages(msgs, snap)
    encoded = wire.encode_results(results, keep=("topic", "queue_partition", "queue_offset"))
    encoded = encoded.withColumn("enqueued_at", F.lit(T0).cast("timestamp"))
    back = wire.decode_results(encoded)
    cols = ["queue_offset", "source_url", "status", "http_status_code", "error", "content",
            "discovered_urls"]
    # The wire format carries no code for a success.
    sent = results.withColumn("http_status_code", F.when(F.col("status") == "HttpError",
                                                         F.col("http_status_code")))
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(
        map(tuple, sent.select(cols).collect()))
    assert back.where("corrupt is not null").count() == 0


def test_malformed_results_are_corrupt(spark):
    # Made-up broken messages for the decoder.
    values = [
        b'{"source_url": "https://a.test/", "status": "Success", "content": "x", "discovered_urls": [',
        b'{"source_url": "https://a.test/", "status": {"Redirected": "https://b.test/"}, "content": null, "discovered_urls": []}',
        b'{"source_url": "https://a.test/", "status": "Success", "content": null}',
        b'{"source_url": 7, "status": "Success", "content": null, "discovered_urls": []}',
        b'{"source_url": "https://a.test/", "status": {"HttpError": 70000}, "content": null, "discovered_urls": []}',
        b'{"source_url": "https://a.test/", "status": {"HttpError": 404, "FetchError": "x"}, "content": null, "discovered_urls": []}',
        b'{"source_url": "https://a.test/", "status": "Success", "content": "x", "discovered_urls": ["a", null]}',
        b'\xff\xfe',
        b'{"source_url": "https://a.test/", "status": {"HttpError": 503}, "discovered_urls": [], "extra": 1}',
    ]
    rows = [(None, v, "crawl-results", 0, i, T0) for i, v in enumerate(values)]
    decoded = wire.decode_results(spark.createDataFrame(rows, schemas.MESSAGE))
    got = {r.queue_offset: r for r in decoded.collect()}
    assert all(got[i].corrupt is not None and got[i].status is None for i in range(8))
    assert got[8].corrupt is None and got[8].status == "HttpError" and got[8].http_status_code == 503
    assert got[8].content is None


def test_repeated_fields_of_results(spark):
    # Made-up messages that repeat fields; only the four known ones may not repeat.
    start = '{"source_url": "https://a.test/", "status": "Success", "content": "c", "discovered_urls": []'
    values = [start + ', "x": 1, "x": 2}', start + ', "x": {"y": 1, "y": [2, {}]}}', start + ', "status": "Success"}',
              start + ', "c\\u006fntent": "d"}', start.replace('"Success"', '{"HttpError": 404, "HttpError": 404}') + "}",
              start + "} x", start + "}, {}", start.replace('"c"', "7") + "}", start.replace('"c"', "NaN") + "}", "[" + start + "}]",
              " " + start + "}\n", "{}", "", start.replace('"', "'") + "}", start.replace('"c"', "true") + "}"]
    rows = [(None, v.encode(), "crawl-results", 0, i, T0) for i, v in enumerate(values)]
    got = wire.decode_results(spark.createDataFrame(rows, schemas.MESSAGE)).where("corrupt IS NULL").collect()
    assert [(r.queue_offset, r.status, r.content) for r in got] == [(i, "Success", "c") for i in (0, 1, 10)]


def test_quarantine_tells_what_is_wrong(spark):
    # Made-up broken messages; the first one's page has a newer valid result.
    good = '{"source_url": "https://a.test/", "status": "Success", "content": null, "discovered_urls": []}'
    values = [(b"https://a.test/", b"\xff{}"), (b"https://b.test/", good[:-9].encode()), (b"\xff", b'{"status": 1}'),
              (b"https://a.test/", good.encode()), (b"https://a.test/", b"[1]"), (b"k", b""), (b"k", b"7 7"),
              (b"k", b'{"status": {"HttpError": 1, "HttpError": 2}}')]
    rows = [(k, v, "crawl-results", 0, i, T0 + dt.timedelta(hours=i)) for i, (k, v) in enumerate(values)]
    messages = spark.createDataFrame(rows + rows[:2], schemas.MESSAGE)
    got = {r.queue_offset: (r.reason, r.source_url, r.recovered, bytes(r.value)) for r in wire.quarantine(messages).collect()}
    assert wire.quarantine(messages).count() == 7
    a, b = "https://a.test/", "https://b.test/"
    assert {i: r[:3] for i, r in got.items()} == {
        0: ("encoding", a, True), 1: ("syntax", b, False), 2: ("schema", None, False), 4: ("schema", a, False),
        5: ("syntax", "k", False), 6: ("syntax", "k", False), 7: ("schema", "k", False)}
    assert all(got[i][3] == values[i][1] for i in got)


def test_live_fetch_with_a_fetch_function(spark):
    # Made-up pages served by a fake fetch function instead of the network.
    site = {"https://a.test/": (200, '<a href="/b">b</a>', None),
            "https://a.test/b": (503, "busy", None)}

    def fetch_one(url):
        if url not in site:
            raise ConnectionError("connection refused")
        return site[url]

    msgs = _messages(spark, [b"https://a.test/", b"HTTPS://A.TEST/b", b"https://c.test/"])
    out = {r.source_url: r for r in crawl.crawl_pages(msgs, fetcher=crawl.paced(fetch_one)).collect()}
    assert out["https://a.test/"].discovered_urls == ["https://a.test/b"]
    assert out["HTTPS://A.TEST/b"].status == "HttpError"
    assert out["https://c.test/"].error == "Request error: connection refused"


def test_archived_links_are_those_of_the_newest_answer(spark):
    snap = _snapshot(spark, [("https://a.test/", 200, "<a href='/old'>x</a>", None),
                             ("HTTPS://A.test", 200, "<a href='/new'>x</a><a href='b'>y</a>", None),
                             ("https://b.test/", 200, "<a href='/x'>x</a>", None), ("https://b.test/", 404, "<a href='/y'>y</a>", None),
                             ("https://c.test/", None, None, "timed out"), ("nonsense", 200, "", None)])
    found = crawl.archived_links(snap)
    assert {r.url: (r.http_status_code, r.error, r.discovered_urls) for r in found.collect()} == {
        "https://a.test/": (200, None, ["https://a.test/b", "https://a.test/new"]),
        "https://b.test/": (404, None, None), "https://c.test/": (None, "timed out", None)}


def test_pages_go_to_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    try:
        crawl.with_links(_snapshot(spark, [("https://a.test/", 200, "", None)]))
        assert int(spark.conf.get(name)) <= 1000
    finally:
        spark.conf.set(name, before)
