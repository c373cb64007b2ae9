"""Archive reports against plain-Python versions over the same rows."""

import hashlib

import pandas as pd
import pytest

from trawl.functions import markup, weburl
from trawl.plans import crawl_jobs, graph_jobs


@pytest.fixture(scope="module")
def snapshot(sf001):
    return pd.read_parquet(f"{sf001}/fetch_snapshot.parquet")


def _status(code):
    if code is None or pd.isna(code):
        return "FetchError"
    return "Success" if 200 <= int(code) <= 299 else "HttpError"


def _latest(snapshot):
    latest = {}
    for r in snapshot.itertuples(index=False):
        url = weburl.normalize(r.url)[0]
        if url is None:
            continue
        key = (r.fetched_at, r.fetch_id)
        if url not in latest or key > latest[url][0]:
            latest[url] = (key, r)
    return {u: r for u, (_, r) in latest.items()}


def _links(latest):
    out = set()
    for url, r in latest.items():
        if _status(r.http_status_code) == "Success":
            for href in markup.anchor_hrefs(r.body if r.body is not None else ""):
                target = weburl.resolve(url, href)[0]
                if target and target.startswith(("http://", "https://")):
                    out.add((url, target))
    return out


def test_broken_links(spark, sf001, snapshot):
    latest = _latest(snapshot)
    want = set()
    for src, dst in _links(latest):
        if dst in latest and _status(latest[dst].http_status_code) != "Success":
            st = _status(latest[dst].http_status_code)
            want.add((src, dst, st, int(latest[dst].http_status_code) if st == "HttpError" else None))
    got = {tuple(r) for r in graph_jobs.broken_links(spark, sf001).collect()}
    assert got == want


def test_dangling_targets(spark, sf001, snapshot):
    latest = _latest(snapshot)
    archived = {weburl.normalize(u)[0] for u in snapshot.url}
    inlinks = {}
    for src, dst in _links(latest):
        if dst not in archived:
            inlinks.setdefault(dst, set()).add(src)
    want = {(u, weburl.normalize(u)[1], len(s)) for u, s in inlinks.items()}
    got = {tuple(r) for r in graph_jobs.dangling_targets(spark, sf001).collect()}
    assert got == want


def test_crawl_status_by_host(spark, sf001, snapshot):
    hosts = {}
    for url, r in _latest(snapshot).items():
        h = hosts.setdefault(weburl.normalize(url)[1], [0, 0, 0, 0, 0, None])
        st = _status(r.http_status_code)
        h[0] += 1
        h[{"Success": 1, "HttpError": 2, "FetchError": 3}[st]] += 1
        if st == "Success":
            h[4] += len((r.body or "").encode("utf-8"))
        h[5] = r.fetched_at if h[5] is None else max(h[5], r.fetched_at)
    got = {r.host: (r.n_urls, r.n_success, r.n_http_error, r.n_fetch_error, r.success_bytes)
           for r in crawl_jobs.crawl_status_by_host(spark, sf001).collect()}
    assert got == {h: tuple(v[:5]) for h, v in hosts.items()}


def test_url_alias_groups(spark, sf001):
    q = pd.read_parquet(f"{sf001}/url_queue.parquet")
    groups = {}
    for v in q.value:
        if v is None:
            continue
        try:
            s = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            continue
        url = weburl.normalize(s)[0]
        if url is not None:
            g = groups.setdefault(url, [set(), 0])
            g[0].add(s)
            g[1] += 1
    want = {(u, len(s), tuple(sorted(s)), n) for u, (s, n) in groups.items() if len(s) >= 2}
    got = {(r.url, r.n_spellings, tuple(r.spellings), r.n_messages)
           for r in crawl_jobs.url_alias_groups(spark, sf001).collect()}
    assert got == want


def test_duplicate_content_groups(spark, sf001, snapshot):
    seen = set(pd.read_parquet(f"{sf001}/seen_urls.parquet").content_sha256.dropna())
    groups = {}
    for r in snapshot.itertuples(index=False):
        url = weburl.normalize(r.url)[0]
        body = r.body if r.body is not None else ""
        if url is None or _status(r.http_status_code) != "Success" or body == "":
            continue
        h = hashlib.sha256(body.encode("utf-8")).hexdigest()
        g = groups.setdefault(h, [set(), 0])
        g[0].add(url)
        g[1] += 1
    want = {(h, len(u), tuple(sorted(u)), n, h in seen)
            for h, (u, n) in groups.items() if len(u) >= 2}
    got = {(r.content_sha256, r.n_urls, tuple(r.urls), r.n_fetches, r.in_seen_set)
           for r in crawl_jobs.duplicate_content_groups(spark, sf001).collect()}
    assert got == want
