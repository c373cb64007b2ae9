"""Continuous queue and crawl-outcome metrics.

Exact repeated rows (and redelivered result messages) are dropped by a
streaming deduplication with no watermark, so a repeat arriving hours later
still counts once and no late row is dropped.  Its state lives in the state
store (RocksDB when configured) and grows with the number of distinct rows.
Window counts are emitted in update mode and merged into a small windows
table, from which rates and the running backlog are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import queue_stats, wire
from trawl.schemas import QUEUE_LOG
from trawl.session import work_path
from trawl.sources.tables import read_messages, stream_table, table_path
from trawl.streaming.runner import head_version, read_head, read_version, run_available, write_version

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def merge_windows(spark: SparkSession, table_root: str, keys: list[str], empty: DataFrame):
    """A foreachBatch function replacing updated window rows in a versioned table."""
    if head_version(spark, table_root) is None:
        write_version(empty, table_root, 0)

    def merge(updates: DataFrame, batch_id: int) -> None:
        current = read_version(spark, table_root, batch_id)
        kept = current.join(updates.select(*keys), keys, "left_anti")
        write_version(kept.unionByName(updates), table_root, batch_id + 1)
        updates.write.mode("overwrite").parquet(f"{table_root}_updates/b{batch_id}")

    return merge


def queue_throughput_stream(spark: SparkSession, folder: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly produce/consume rates, bytes and backlog per topic, continuously."""
    root = root or work_path(spark, "queue_throughput_stream")
    _use_rocksdb(spark)
    log = stream_table(spark, folder, "queue_log", QUEUE_LOG, max_files_per_trigger)
    counts = queue_stats.window_counts(log.dropDuplicates())
    empty = spark.createDataFrame(
        [], "topic string, window_start timestamp, produced bigint, consumed bigint, "
            "produced_bytes bigint")
    merge = merge_windows(spark, f"{root}/windows", ["topic", "window_start"], empty)
    run_available(counts.writeStream.outputMode("update").foreachBatch(merge),
                  f"{root}/checkpoint")
    return queue_stats.with_rates(read_head(spark, f"{root}/windows"))


def crawl_status_rates_stream(spark: SparkSession, folder: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Crawl outcomes per ten-minute window of message time, continuously."""
    root = root or work_path(spark, "crawl_status_rates_stream")
    _use_rocksdb(spark)
    messages = read_messages(spark, table_path(folder, "result_queue"), streaming=True,
                             max_per_trigger=max_files_per_trigger)
    unique = messages.dropDuplicates(["topic", "queue_partition", "queue_offset"])
    decoded = wire.decode_results(unique)
    counts = decoded.groupBy(F.window("enqueued_at", "10 minutes").start.alias("window_start")).agg(
        F.count_if((F.col("status") == "Success") & F.col("corrupt").isNull()).alias("n_success"),
        F.count_if((F.col("status") == "HttpError") & F.col("corrupt").isNull()).alias("n_http_error"),
        F.count_if((F.col("status") == "FetchError") & F.col("corrupt").isNull()).alias("n_fetch_error"),
        F.count_if(F.col("corrupt").isNotNull()).alias("n_corrupt"))
    empty = spark.createDataFrame(
        [], "window_start timestamp, n_success bigint, n_http_error bigint, "
            "n_fetch_error bigint, n_corrupt bigint")
    merge = merge_windows(spark, f"{root}/windows", ["window_start"], empty)
    run_available(counts.writeStream.outputMode("update").foreachBatch(merge),
                  f"{root}/checkpoint")
    return read_head(spark, f"{root}/windows")
