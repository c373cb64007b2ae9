"""Past fetches against the robots rules of their time."""

import datetime as dt
import random

from trawl import schemas
from trawl.operators import politeness

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def _audit(spark, fetches, files):
    snapshot = spark.createDataFrame([(i, u, t, 200, None, None, None) for i, u, t in fetches], schemas.FETCH_SNAPSHOT)
    found = politeness.audit_politeness(snapshot, spark.createDataFrame(files, schemas.ROBOTS_TXT))
    return {r.fetch_id: (r.disallowed, r.too_soon, r.gap_s, r.crawl_delay) for r in found.collect()}


def test_only_rules_in_force_at_the_time_count(spark):
    # Made-up rules that first allow, then forbid, then allow /x again.
    files = [("https://a.test", _at(5), 200, "User-agent: *\nAllow: /"),
             ("HTTPS://A.TEST:443", _at(30), 200, "User-agent: *\nDisallow: /x\nCrawl-delay: 10"),
             ("https://a.test", _at(80), 200, "User-agent: *\nDisallow:"),
             ("https://b.test", _at(0), None, None)]
    fetches = [(1, "https://a.test/x", _at(1)), (2, "https://a.test/x", _at(29)), (3, "https://A.test/x#f", _at(30)),
               (4, "https://a.test/y", _at(30) + dt.timedelta(seconds=9.5)), (5, "https://a.test/x", _at(79)),
               (6, "https://a.test/x", _at(81)), (7, "https://b.test/", _at(100)), (8, "https://c.test/", _at(1)),
               (9, "mailto:x@a.test", _at(40)), (10, "nonsense", _at(40))]
    assert _audit(spark, fetches, files) == {
        3: (True, False, 3600.0, 10.0), 4: (False, True, 9.5, 10.0),
        5: (True, False, 49 * 3600 - 9.5, 10.0), 7: (True, False, None, None)}


def test_no_fetches_or_no_rules(spark):
    assert _audit(spark, [], [("https://a.test", T0, 200, "User-agent: *\nDisallow: /")]) == {}
    assert _audit(spark, [(1, "https://a.test/", T0)], []) == {}


def test_a_hot_origin_is_spread_over_tasks(spark):
    draw = random.Random(4)
    times = sorted(draw.sample(range(14 * 24 * 3600), 2000))
    fetches = [(i, f"https://hot.test/{i}", T0 + dt.timedelta(seconds=s)) for i, s in enumerate(times)]
    got = _audit(spark, fetches, [("https://hot.test", T0, 200, "User-agent: *\nCrawl-delay: 100")])
    gaps = {i: b - a for i, (a, b) in enumerate(zip(times, times[1:]), 1)}
    assert {i: row[2] for i, row in got.items()} == {i: float(g) for i, g in gaps.items() if g < 100}

    rows = spark.createDataFrame([("https://hot.test", t) for _, _, t in fetches], "origin string, fetched_at timestamp")
    versions = politeness.robots_versions(spark.createDataFrame(
        [("https://hot.test", T0, 200, "")], schemas.ROBOTS_TXT))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = politeness.in_force(rows, versions).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(tasks) == 2000 and max(tasks) < 1000
