"""Broker-log metrics against a pandas computation."""

import datetime as dt

import pandas as pd

from trawl import schemas
from trawl.operators import queue_stats

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_lag_never_negative_and_repeats_count_once(spark):
    rows = [(T0, "t", 0, 1, "produced", "k", 10, "p1"),
            (T0, "t", 0, 1, "produced", "k", 10, "p1"),
            (T0 + dt.timedelta(minutes=5), "t", 0, 1, "consumed", "k", 10, "c1"),
            (T0 + dt.timedelta(minutes=6), "t", 0, 1, "consumed", "k", 10, "c2"),
            (T0 + dt.timedelta(hours=2), "t", 0, 2, "consumed", "k", 10, "c1")]
    log = spark.createDataFrame(rows, schemas.QUEUE_LOG)
    got = queue_stats.queue_metrics(log).orderBy("window_start").collect()
    assert [(r.produced, r.consumed, r.lag) for r in got] == [(1, 2, 0), (0, 1, 0)]
    lag = queue_stats.queue_lag_by_partition(log).first()
    assert (lag.produced, lag.consumed, lag.never_consumed, lag.redelivered) == (1, 2, 0, 1)


def test_hourly_counts_match_pandas(spark, sf001):
    from trawl.sources.tables import read_table
    log = read_table(spark, sf001, "queue_log")
    got = {(r.topic, r.window_start.replace(tzinfo=None)): (r.produced, r.consumed)
           for r in queue_stats.queue_metrics(log).collect()}
    pdf = pd.read_parquet(f"{sf001}/queue_log.parquet").drop_duplicates()
    pdf["w"] = pdf["ts"].dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    want = pdf.groupby(["topic", "w"]).kind.agg(
        produced=lambda k: (k == "produced").sum(), consumed=lambda k: (k == "consumed").sum())
    assert len(got) == len(want)
    for (topic, w), row in want.iterrows():
        assert got[(topic, w.to_pydatetime())] == (row.produced, row.consumed)


def test_latency_percentiles_within_rank_error(spark, sf001):
    from trawl.sources.tables import read_table
    log = read_table(spark, sf001, "queue_log")
    got = queue_stats.queue_latency_percentiles(log).collect()
    pdf = pd.read_parquet(f"{sf001}/queue_log.parquet").drop_duplicates()
    prod = pdf[pdf.kind == "produced"].groupby(["topic", "queue_partition", "queue_offset"]).ts.min()
    cons = pdf[pdf.kind == "consumed"].groupby(["topic", "queue_partition", "queue_offset"]).ts.min()
    both = pd.concat([prod.rename("p"), cons.rename("c")], axis=1).dropna().reset_index()
    both["lat"] = (both.c - both.p).dt.total_seconds()
    both["day"] = both.p.dt.tz_convert("UTC").dt.date
    for r in got:
        lat = sorted(both[(both.topic == r.topic) & (both.day == r.day)].lat)
        n = len(lat)
        assert r.n_messages == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = min(max(int((q - 0.01) * n), 1), n)
            hi = min(max(-(-int((q + 0.01) * n * 1000000) // 1000000), 1), n)
            assert lat[lo - 1] - 1e-6 <= v <= lat[hi - 1] + 1e-6
