"""Keeping the page table current from the result topic as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import pages, wire
from trawl.plans.crawl_jobs import page_table
from trawl.session import work_path
from trawl.sources.tables import read_messages, table_path
from trawl.streaming.change_log import ChangeLog
from trawl.streaming.runner import run_available

COLUMNS = ("source_url string, content string, http_status_code int, fetched_at timestamp, seq long, "
           "is_change int, queue_partition int")


def store_results_stream(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None, compact_every: int = 50,
                         checkpoint: str | None = None) -> DataFrame:
    """Merge every micro-batch of results into the page table and return it.

    The table starts from ``crawled_pages`` if there is one. A batch appends only its own changes;
    the newest write per URL wins by message time and offset, whatever batch it arrives in. Every
    ``compact_every`` batches the table is written anew. Applying the same changes twice gives the
    same rows, so a replayed batch leaves the table as one clean run would. Corrupt messages go to
    ``quarantine/b<id>``.
    """
    root = root or work_path(spark, "store_results_stream")
    stored = ChangeLog(spark, f"{root}/pages", COLUMNS, lambda rows: pages.upsert_pages(None, rows))
    current = page_table(spark, folder)
    if current is not None:
        stored.start_from(current.select(*pages.PAGE_COLUMNS, F.lit(0).alias("is_change"),
                                         F.lit(-1).alias("queue_partition")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        decoded = wire.decode_results(batch).persist()
        wire.corrupt_results(decoded).select(
            "topic", "queue_partition", "queue_offset", "enqueued_at", "corrupt"
        ).write.mode("overwrite").parquet(f"{root}/quarantine/b{batch_id}")
        stored.append(pages.page_changes(decoded), batch_id)
        decoded.unpersist()
        if (batch_id + 1) % compact_every == 0:
            stored.compact(batch_id + 1)

    messages = read_messages(spark, table_path(folder, "result_queue"), streaming=True,
                             max_per_trigger=max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(merge), checkpoint or f"{root}/checkpoint")
    return stored.read().select(*pages.PAGE_COLUMNS)
