"""Broker-log jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawl.operators import queue_stats
from trawl.plans.common import table


def queue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly produce and consume rates, MiB/s and backlog per topic."""
    return queue_stats.queue_metrics(table(spark, folder, "queue_log"))


def queue_lag_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Produced, consumed, never consumed and redelivered messages per partition."""
    return queue_stats.queue_lag_by_partition(table(spark, folder, "queue_log"))


def queue_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily delivery-latency percentiles per topic."""
    return queue_stats.queue_latency_percentiles(table(spark, folder, "queue_log"))


def queue_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Produced messages, bytes and share per message key."""
    return queue_stats.queue_key_skew(table(spark, folder, "queue_log"))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages consumed more than once, with times and clients."""
    return queue_stats.redelivered_messages(table(spark, folder, "queue_log"))


# DuckDB SQL stating what each job returns (tables as views under their names), used by the tests.

QUEUE_METRICS_SQL = """
WITH events AS (SELECT DISTINCT * FROM queue_log),
windows AS (
  SELECT topic, time_bucket(INTERVAL '1 hour', ts) AS window_start,
         count(*) FILTER (WHERE kind = 'produced') AS produced,
         count(*) FILTER (WHERE kind = 'consumed') AS consumed,
         coalesce(sum(n_bytes) FILTER (WHERE kind = 'produced'), 0) AS produced_bytes
  FROM events GROUP BY ALL)
SELECT topic, window_start, produced, consumed,
       produced::DOUBLE / 3600 AS produced_per_s,
       consumed::DOUBLE / 3600 AS consumed_per_s,
       produced_bytes::DOUBLE / 1048576 / 3600 AS mib_per_s,
       greatest(0, sum(produced - consumed) OVER (
         PARTITION BY topic ORDER BY window_start
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS lag
FROM windows
"""

QUEUE_LAG_BY_PARTITION_SQL = """
WITH events AS (SELECT DISTINCT * FROM queue_log),
messages AS (
  SELECT topic, queue_partition, queue_offset,
         count(*) FILTER (WHERE kind = 'produced') AS n_produced,
         count(*) FILTER (WHERE kind = 'consumed') AS n_consumed
  FROM events GROUP BY ALL)
SELECT topic, queue_partition,
       count(*) FILTER (WHERE n_produced > 0) AS produced,
       count(*) FILTER (WHERE n_consumed > 0) AS consumed,
       count(*) FILTER (WHERE n_produced > 0 AND n_consumed = 0) AS never_consumed,
       count(*) FILTER (WHERE n_consumed >= 2) AS redelivered,
       max(queue_offset) FILTER (WHERE n_produced > 0) AS last_offset
FROM messages GROUP BY ALL
"""

QUEUE_KEY_SKEW_SQL = """
WITH produced AS (SELECT DISTINCT * FROM queue_log WHERE kind = 'produced'),
per_key AS (
  SELECT topic, msg_key, count(*) AS n_messages, sum(n_bytes)::BIGINT AS n_bytes
  FROM produced GROUP BY ALL)
SELECT topic, msg_key, n_messages, n_bytes,
       n_messages::DOUBLE / sum(n_messages) OVER (PARTITION BY topic) AS share
FROM per_key
"""

REDELIVERED_MESSAGES_SQL = """
WITH consumed AS (SELECT DISTINCT * FROM queue_log WHERE kind = 'consumed')
SELECT topic, queue_partition, queue_offset, count(*) AS n_consumed,
       min(ts) AS first_consumed_at, max(ts) AS last_consumed_at,
       list_sort(list_distinct(list(client_id))) AS clients
FROM consumed GROUP BY ALL HAVING count(*) >= 2
"""
