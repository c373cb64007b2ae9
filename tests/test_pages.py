"""Page-table upserts: newest whole row wins, idempotent."""

import datetime as dt

from trawl import schemas
from trawl.operators import pages, wire

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _results(spark, items):
    rows = [(None, v.encode(), "crawl-results", p, o, T0 + dt.timedelta(hours=h))
            for v, p, o, h in items]
    return wire.decode_results(spark.createDataFrame(rows, schemas.MESSAGE))


def test_later_failure_replaces_content(spark):
    ok = '{"source_url": "https://a.test/", "status": "Success", "content": "hi", "discovered_urls": []}'
    gone = '{"source_url": "https://a.test/", "status": {"HttpError": 404}, "content": null, "discovered_urls": []}'
    decoded = _results(spark, [(ok, 0, 1, 1), (gone, 0, 2, 2)])
    out = pages.upsert_pages(None, pages.page_changes(decoded)).collect()
    assert [(r.source_url, r.content, r.http_status_code) for r in out] == [
        ("https://a.test/", None, 404)]


def test_upsert_twice_equals_once_and_keeps_untouched_rows(spark):
    current = spark.createDataFrame(
        [("https://old.test/", "old", 200, T0, 1), ("https://a.test/", "before", 200, T0, 1)],
        schemas.CRAWLED_PAGES)
    ok = '{"source_url": "https://a.test/", "status": "Success", "content": "after", "discovered_urls": []}'
    changes = pages.page_changes(_results(spark, [(ok, 3, 9, 5), (ok, 3, 9, 5)]))
    once = pages.upsert_pages(current, changes).select(*pages.PAGE_COLUMNS)
    twice = pages.upsert_pages(once, changes).select(*pages.PAGE_COLUMNS)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {r.source_url: r.content for r in once.collect()}
    assert got == {"https://old.test/": "old", "https://a.test/": "after"}


def test_content_store_round_trip(spark, scratch):
    current = spark.createDataFrame(
        [("https://a.test/", "body a", 200, T0, 1), ("https://b.test/", "", 200, T0, 2),
         ("https://c.test/", None, 404, T0, 3)], schemas.CRAWLED_PAGES)
    store, rows = pages.store_content(current)
    pages.write_content_store(store, f"{scratch}/store")
    back = pages.read_content(spark, f"{scratch}/store", rows.where("content_key is not null"))
    assert sorted((r.source_url, r.content) for r in back.collect()) == [
        ("https://a.test/", "body a"), ("https://b.test/", "")]


def test_content_changes_with_a_hot_url_matches_brute_force(spark):
    import random
    random.seed(3)
    rows = []
    for i in range(400):
        url = "https://hot.test/" if i % 4 else f"https://c{i % 7}.test/"
        code = random.choice([200, 200, 200, 404, None])
        body = random.choice(["a", "b", "a"]) if code == 200 else None
        rows.append((i, url, T0 + dt.timedelta(minutes=random.randint(0, 50)), code, None, body,
                     "timeout" if code is None else None))
    snap = spark.createDataFrame(rows, schemas.FETCH_SNAPSHOT)
    got = sorted(map(tuple, pages.content_changes(snap, partitions=7).collect()))
    status = lambda c: "FetchError" if c is None else ("Success" if 200 <= c < 300 else "HttpError")
    want = []
    by_url = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_url.setdefault(r[1], []).append(r)
    for url, rs in by_url.items():
        for prev, cur in zip(rs, rs[1:]):
            s, ps = status(cur[3]), status(prev[3])
            changed = (cur[5] != prev[5]) if s == ps == "Success" else None
            want.append((url, cur[0], prev[0], s, ps, changed))
    assert got == sorted(want)
