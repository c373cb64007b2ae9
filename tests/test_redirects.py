"""Crawling through redirects, on exchanges made up for the tests."""

import datetime as dt

import pytest

from trawl import schemas
from trawl.operators import redirects

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _crawl(spark, asked, exchanges):
    rows = [(i, url, T0 + dt.timedelta(seconds=i), code,
             None if code is None else [("X-Other", "/no"), *([("LOCATION", to)] if to is not None else []), ("location", "/late")]
             if code and 300 <= code < 400 and to != "none" else [], body, error)
            for i, (url, code, to, body, error) in enumerate(exchanges)]
    messages = [(None, u.encode(), "urls-to-crawl", 0, i, T0) for i, u in enumerate(asked)]
    out = redirects.crawl_following_redirects(spark.createDataFrame(messages, schemas.MESSAGE),
                                              spark.createDataFrame(rows, schemas.HTTP_EXCHANGES))
    return [(r.final_url, r.n_redirects, r.status, r.http_status_code, r.content, r.discovered_urls, r.error)
            for r in out.orderBy("queue_offset").collect()]


def test_final_answers(spark):
    exchanges = [("https://a.test/old", 301, "//b.test/dir/page#part", None, None),
                 ("https://b.test/dir/page", 200, None, '<a href="next">n</a>', None),
                 ("https://a.test/none", 302, "none", "moved", None), ("https://a.test/bad", 302, "http://[", None, None),
                 ("https://a.test/out", 307, "https://c.test/", None, None),
                 ("https://a.test/down", 308, "/dead", None, None), ("https://a.test/dead", None, None, None, "timed out"),
                 ("https://a.test/not", 304, "/old", None, None),
                 ("https://a.test/again", 301, "/gone", None, None), ("https://A.test:443/again", 200, None, "new", None)]
    asked = ["https://a.test/old", "https://a.test/old", "https://a.test/none", "https://a.test/bad", "https://a.test/out",
             "https://a.test/down", "https://a.test/not", "https://a.test/again", "nonsense"]
    got = _crawl(spark, asked, exchanges)
    # Links are resolved against the URL that was asked for.
    moved = ("https://b.test/dir/page", 1, "Success", 200, '<a href="next">n</a>', ["https://a.test/next"], None)
    assert got[:2] == [moved, moved]
    assert got[2] == ("https://a.test/none", 0, "HttpError", 302, None, [], None)
    assert got[3] == ("https://a.test/bad", 0, "HttpError", 302, None, [], None)
    assert got[4] == ("https://c.test/", 1, "FetchError", None, None, [], "Request error: not in snapshot")
    assert got[5] == ("https://a.test/dead", 1, "FetchError", None, None, [], "Request error: timed out")
    assert got[6][:4] == ("https://a.test/not", 0, "HttpError", 304)
    assert got[7][:5] == ("https://a.test/again", 0, "Success", 200, "new")
    assert got[8][:3] == (None, 0, "FetchError") and got[8][-1].startswith("URL parsing error: ")


def test_at_most_ten_redirects(spark):
    chain = [(f"https://a.test/{k}", 302, f"/{k + 1}", None, None) for k in range(14)]
    chain += [("https://a.test/14", 200, None, "end", None), ("https://a.test/self", 302, "/self", None, None),
              ("https://a.test/p", 302, "/q", None, None), ("https://a.test/q", 302, "/p", None, None)]
    got = _crawl(spark, ["https://a.test/4", "https://a.test/3", "https://a.test/13", "https://a.test/self", "https://a.test/p"], chain)
    assert got[0][:5] == ("https://a.test/14", 10, "Success", 200, "end")
    assert got[1][:4] == ("https://a.test/13", 10, "FetchError", None)
    assert got[1][-1] == "Request error: more than 10 redirects"
    assert got[2][:3] == ("https://a.test/14", 1, "Success")
    assert got[3][:3] == ("https://a.test/self", 10, "FetchError")
    assert got[4][:3] == ("https://a.test/p", 10, "FetchError")


@pytest.mark.parametrize("most", [1, 2, 3, 5, 7, 10, 12])
def test_any_limit_is_kept(spark, most):
    steps = spark.createDataFrame([(k, f"https://a.test/{k}", T0, 301, [("Location", f"/{k + 1}")], None, None)
                                   for k in range(20)], schemas.HTTP_EXCHANGES)
    ends = {r.url: (r.to, r.hops, r.goes_on) for r in redirects.redirect_ends(steps, most).collect()}
    for k in range(20):
        hops = min(most, 20 - k)
        assert ends[f"https://a.test/{k}"] == (f"https://a.test/{k + hops}", hops, k + hops < 20)
