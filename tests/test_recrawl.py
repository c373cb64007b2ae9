"""Change rates and re-crawl order against made-up pages and plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pandas as pd
import pytest

from trawl.functions import weburl
from trawl.operators import recrawl

START = dt.datetime(2026, 3, 1)
SNAPSHOT = "fetch_id long, url string, fetched_at timestamp, http_status_code int, content_type string, body string, error string"


def _likeliest_rate(changed, still):
    """The solution by bisection, with the two added intervals of one day."""
    changed, still = [*changed, 1.0], sum(still) + 1.0
    low, high = 1e-9, 1e9
    for _ in range(200):
        r = math.sqrt(low * high)
        total = sum(t / math.expm1(r * t) for t in changed if r * t < 700)
        low, high = (r, high) if total > still else (low, r)
    return low


def _by_hand(rows):
    visits, newest = defaultdict(list), max(r.fetched_at for r in rows)
    for r in rows:
        url = weburl.normalize(r.url)[0]
        if url and url.startswith(("http://", "https://")) and not pd.isna(r.http_status_code) \
                and 200 <= r.http_status_code < 300:
            visits[url].append((r.fetched_at, r.fetch_id, r.body or ""))
    out = {}
    for url, seen in visits.items():
        seen.sort()
        steps = [((b[0] - a[0]).total_seconds() / 86400, a[2] != b[2]) for a, b in zip(seen, seen[1:])]
        changed = [t for t, moved in steps if t > 0 and moved]
        rate = _likeliest_rate(changed, [t for t, moved in steps if t > 0 and not moved])
        out[url] = (len(seen), len(changed), rate, rate * (newest - seen[-1][0]).total_seconds() / 86400)
    return out


def _visited(name, rate, visits, rng, first_id):
    """Made-up visits, three days apart on average, of a page that changes ``rate`` times a day."""
    day, version, rows = 0.0, 0, []
    for i in range(visits):
        gap = rng.expovariate(1 / 3)
        day += gap
        version += rng.random() < 1 - math.exp(-rate * gap)
        rows.append((first_id + i, name, START + dt.timedelta(days=day), 200, "text/html", f"v{version}", None))
    return rows


def test_known_rates_are_found_within_a_fifth(spark):
    rng = random.Random(5)
    rates = {"http://a.test/": 0.05, "http://b.test/": 0.3, "http://c.test/": 1.0}
    rows = [r for i, (url, rate) in enumerate(rates.items()) for r in _visited(url, rate, 3000, rng, i * 10_000)]
    intervals = recrawl.visit_intervals(spark.createDataFrame(rows, SNAPSHOT))
    for group_size in (100_000, 100):
        got = {r.url: r.change_rate for r in recrawl.change_rates(intervals, group_size=group_size).collect()}
        assert got == {url: pytest.approx(rate, rel=0.2) for url, rate in rates.items()}


def test_failed_fetches_between_visits_change_no_rate(spark):
    ok = [(1, "http://a.test/", START, 200, None, "x", None),
          (2, "http://a.test", START + dt.timedelta(days=4), 200, None, "y", None),
          (3, "http://once.test/", START, 204, None, None, None)]
    failed = [(4, "http://a.test/", START + dt.timedelta(days=1), 500, None, "oops", None),
              (5, "http://a.test/", START + dt.timedelta(days=2), None, None, None, "timeout"),
              (6, "mailto:a@a.test", START, 200, None, "x", None)]
    plans = []
    for rows in (ok, ok + failed):
        plan = recrawl.plan_recrawls(spark.createDataFrame(rows, SNAPSHOT))
        plans.append({r.url: (r.n_visits, r.n_changes, r.change_rate) for r in plan.collect()})
    assert plans[0] == plans[1]
    assert plans[0]["http://once.test/"] == (1, 0, pytest.approx(math.log(2)))


def test_empty_archive(spark):
    assert recrawl.plan_recrawls(spark.createDataFrame([], SNAPSHOT)).collect() == []
