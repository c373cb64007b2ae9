"""Message-broker log analytics: rates, backlog, lag, latency and key skew.

The log has one row per produced or consumed message event; exact repeated
rows are logging noise and count once.  All aggregations are partial (combined
map-side), so a hot key or partition does not gather its rows into one task.
The running backlog is a window over the already aggregated per-hour rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "queue_partition", "queue_offset"]


def distinct_events(log: DataFrame) -> DataFrame:
    """The log with exact repeated rows counted once."""
    return log.dropDuplicates()


def window_counts(log: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Per topic and aligned window: produced, consumed and produced bytes."""
    return (log.groupBy("topic", F.window("ts", interval).start.alias("window_start"))
               .agg(F.count_if(F.col("kind") == "produced").alias("produced"),
                    F.count_if(F.col("kind") == "consumed").alias("consumed"),
                    F.coalesce(F.sum(F.when(F.col("kind") == "produced", F.col("n_bytes"))),
                               F.lit(0)).cast("long").alias("produced_bytes")))


def with_rates(counts: DataFrame, seconds: float = 3600.0) -> DataFrame:
    """Add per-second rates, produced MiB/s and the running backlog ``lag``."""
    running = Window.partitionBy("topic").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    backlog = F.sum(F.col("produced") - F.col("consumed")).over(running)
    return counts.select(
        "topic", "window_start", "produced", "consumed",
        (F.col("produced") / seconds).alias("produced_per_s"),
        (F.col("consumed") / seconds).alias("consumed_per_s"),
        (F.col("produced_bytes") / 1048576.0 / seconds).alias("mib_per_s"),
        F.greatest(F.lit(0), backlog).cast("long").alias("lag"),
    )


def queue_metrics(log: DataFrame, interval: str = "1 hour", seconds: float = 3600.0) -> DataFrame:
    """Hourly produce/consume counts, rates, MiB/s and backlog per topic."""
    return with_rates(window_counts(distinct_events(log), interval), seconds)


def _per_message(log: DataFrame) -> DataFrame:
    events = distinct_events(log)
    return events.groupBy(*MESSAGE_KEY).agg(
        F.count_if(F.col("kind") == "produced").alias("n_produced"),
        F.count_if(F.col("kind") == "consumed").alias("n_consumed"),
        F.min(F.when(F.col("kind") == "produced", F.col("ts"))).alias("produced_at"),
        F.min(F.when(F.col("kind") == "consumed", F.col("ts"))).alias("first_consumed_at"),
    )


def queue_lag_by_partition(log: DataFrame) -> DataFrame:
    """Per topic partition: produced, consumed, never consumed, redelivered
    messages and the last produced offset."""
    msgs = _per_message(log)
    return msgs.groupBy("topic", "queue_partition").agg(
        F.count_if(F.col("n_produced") > 0).alias("produced"),
        F.count_if(F.col("n_consumed") > 0).alias("consumed"),
        F.count_if((F.col("n_produced") > 0) & (F.col("n_consumed") == 0)).alias("never_consumed"),
        F.count_if(F.col("n_consumed") >= 2).alias("redelivered"),
        F.max(F.when(F.col("n_produced") > 0, F.col("queue_offset"))).alias("last_offset"),
    )


def queue_latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily approximate p50/p95/p99 delivery latency per topic (seconds from
    production to first consumption), using a mergeable quantile sketch."""
    msgs = _per_message(log).where(F.col("produced_at").isNotNull()
                                   & F.col("first_consumed_at").isNotNull())
    latency = (F.unix_micros(F.col("first_consumed_at")) - F.unix_micros(F.col("produced_at"))) / 1e6
    day = F.date_from_unix_date(F.floor(F.unix_micros("produced_at") / 86_400_000_000).cast("int"))
    q = msgs.select("topic", day.alias("day"), latency.alias("latency_s"))
    pct = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    return (q.groupBy("topic", "day")
             .agg(F.count("*").alias("n_messages"), pct.alias("p"))
             .select("topic", "day", "n_messages",
                     F.col("p")[0].cast("double").alias("p50"),
                     F.col("p")[1].cast("double").alias("p95"),
                     F.col("p")[2].cast("double").alias("p99")))


def queue_key_skew(log: DataFrame) -> DataFrame:
    """Share of each topic's produced messages and bytes per message key."""
    produced = distinct_events(log).where(F.col("kind") == "produced")
    per_key = produced.groupBy("topic", "msg_key").agg(
        F.count("*").alias("n_messages"), F.sum("n_bytes").cast("long").alias("n_bytes"))
    totals = produced.groupBy("topic").agg(F.count("*").alias("__total"))
    return (per_key.join(totals, "topic")
                   .withColumn("share", F.col("n_messages") / F.col("__total"))
                   .drop("__total"))


def redelivered_messages(log: DataFrame) -> DataFrame:
    """Messages with two or more distinct consumed rows, when and by whom."""
    consumed = distinct_events(log).where(F.col("kind") == "consumed")
    return (consumed.groupBy(*MESSAGE_KEY)
                    .agg(F.count("*").alias("n_consumed"),
                         F.min("ts").alias("first_consumed_at"),
                         F.max("ts").alias("last_consumed_at"),
                         F.array_sort(F.collect_set("client_id")).alias("clients"))
                    .where(F.col("n_consumed") >= 2))
