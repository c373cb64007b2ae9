"""Requeued URLs and scheduled retries, on small tables made up for the test."""

from datetime import datetime, timedelta, timezone

from trawl import schemas
from trawl.operators import recovery, wire

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(minutes):
    return START + timedelta(minutes=minutes)


def message(offset, value, minutes):
    return (None, value.encode(), "t", 0, offset, at(minutes))


def result(offset, url, minutes, status='"Success"'):
    return message(offset, f'{{"source_url":"{url}","status":{status},"content":null,"discovered_urls":[]}}', minutes)


def test_unanswered_urls(spark):
    queue = spark.createDataFrame([
        message(1, "http://a.test/", 0), message(2, "http://a.test/", 9), message(2, "http://a.test/", 9),
        message(3, "http://b.test/", 1), message(4, "not a url", 2), message(5, "http://c.test/", 3),
    ], schemas.MESSAGE)
    results = spark.createDataFrame([
        result(1, "http://a.test/", 5), result(2, "http://b.test/", 1, '{"HttpError":500}'),
        result(3, "http://c.test/", 8, '"Unknown"')], schemas.MESSAGE)
    urls = recovery.unanswered_urls(queue, wire.decode_results(results))
    got = {r.source_url: (r.n_unanswered, r.waiting_since.timestamp(),
                          r.last_answer_at and r.last_answer_at.timestamp()) for r in urls.collect()}
    assert got == {"http://a.test/": (1, at(9).timestamp(), at(5).timestamp()),
                   "not a url": (1, at(2).timestamp(), None),
                   "http://c.test/": (1, at(3).timestamp(), None)}
    sent = {(bytes(r.value), r.key and bytes(r.key)) for r in recovery.url_messages(urls).collect()}
    assert sent == {(b"http://a.test/", b"a.test"), (b"not a url", None), (b"http://c.test/", b"c.test")}


def test_retry_schedule(spark):
    def row(number, url, minutes, code, *headers):
        return (number, url, at(minutes), code, list(headers) if code else None, None, None)

    rows = spark.createDataFrame([
        row(1, "http://A.test/x", 0, 503, ("RETRY-after", " 600 ")),
        row(2, "http://a.test/x", 1, 500),
        row(3, "http://a.test/y", 2, 503, ("Retry-After", "Sun, 01 Mar 2026 01:25:55 GMT")),
        row(4, "http://a.test/y", 3, 200, ("Retry-After", "999999999")),
        row(5, "http://b.test/", 4, None),
        row(6, "http://c.test/", 5, 429, ("Retry-After", "soon"), ("Retry-After", "-5"), ("Retry-After", None)),
        row(7, "http://d.test/", 6, 404), row(8, "mailto:x@d.test", 7, 500),
    ], schemas.HTTP_EXCHANGES)
    got = {r.url: (r.host, r.failed_at.timestamp(), r.not_before.timestamp())
           for r in recovery.retry_schedule(rows).collect()}
    assert got == {
        "http://a.test/x": ("a.test", at(1).timestamp(), (START + timedelta(hours=1, minutes=25, seconds=55)).timestamp()),
        "http://b.test/": ("b.test", at(4).timestamp(), at(4).timestamp()),
        "http://c.test/": ("c.test", at(5).timestamp(), at(5).timestamp())}
