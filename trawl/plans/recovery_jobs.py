"""Jobs that queue lost or failed fetches again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawl.operators import recovery
from trawl.plans.common import decoded_results, table
from trawl.session import work_path
from trawl.sources.sinks import write_messages


def requeue_unanswered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """List queued URLs without a later valid result and publish each one as a URL message."""
    root = work_path(spark, "requeued_urls")
    recovery.unanswered_urls(table(spark, folder, "url_queue"), decoded_results(spark, folder)
                             ).write.parquet(f"{root}/urls")
    urls = spark.read.parquet(f"{root}/urls")
    write_messages(recovery.url_messages(urls), f"{root}/messages")
    return urls


def schedule_retries(spark: SparkSession, folder: str) -> DataFrame:
    """URLs whose latest fetch failed for the time being, and the earliest time to try again."""
    return recovery.retry_schedule(table(spark, folder, "http_exchanges"))
