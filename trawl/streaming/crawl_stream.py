"""The crawl worker as a continuous query over the URL queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawl.operators import crawl, wire
from trawl.session import materialize, work_path
from trawl.sources.sinks import write_messages
from trawl.sources.tables import read_messages, read_table, table_path
from trawl.streaming.runner import run_available


def crawl_queue_stream(spark: SparkSession, folder: str, root: str | None = None,
                       max_files_per_trigger: int | None = None, kafka_servers: str | None = None,
                       results_topic: str = "crawl-results") -> DataFrame:
    """Crawl the URL queue as a stream and publish keyed JSON results.

    Which archived fetch answers each URL is worked out once, without bodies; a
    micro-batch joins only the bodies of its own URLs.  Each batch's results go to a
    folder named by its id, which a replay writes again, and the checkpoint records a
    batch as done only after that, so a stopped job resumes without loss or
    duplicates.  With ``kafka_servers`` the results go to ``results_topic``
    instead (at least once) and are not read back.  Returns the published
    results.
    """
    root = root or work_path(spark, "crawl_queue_stream")
    snapshot = read_table(spark, folder, "fetch_snapshot")
    heads = materialize(crawl.archive_heads(snapshot))

    def publish(batch: DataFrame, batch_id: int) -> None:
        results = crawl.crawl_pages(batch, snapshot, heads=heads)
        encoded = wire.encode_results(results, keep=("queue_partition", "queue_offset"))
        if kafka_servers:
            write_messages(encoded, kafka_servers, format="kafka", topic=results_topic)
        else:
            write_messages(encoded, f"{root}/results/batch={batch_id}", mode="overwrite")

    messages = read_messages(spark, table_path(folder, "url_queue"), streaming=True,
                             max_per_trigger=max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(publish), f"{root}/checkpoint")
    schema = "key binary, value binary, queue_partition int, queue_offset long"
    if kafka_servers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/results").drop("batch")
