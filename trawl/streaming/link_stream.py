"""Keeping the link graph current from the result topic as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawl.operators import graph, wire
from trawl.session import work_path
from trawl.sources.tables import read_messages, table_path
from trawl.streaming.change_log import ChangeLog
from trawl.streaming.runner import run_available

COLUMNS = ("url string, host string, status string, content string, discovered_urls array<string>, "
           "enqueued_at timestamp, queue_offset long, queue_partition int")


def page_links(spark: SparkSession, root: str) -> ChangeLog:
    """The newest result of every page, with its links and without its body."""
    return ChangeLog(spark, f"{root}/page_links", COLUMNS, graph.newest_by_url)


def link_graph_stream(spark: SparkSession, folder: str, root: str | None = None,
                      max_files_per_trigger: int | None = None, compact_every: int = 50) -> DataFrame:
    """Apply every micro-batch of results to the link graph and return its edges.

    A page's edges are those of its newest valid result, so a new result takes back the links that
    the page no longer has, a failure takes back all of them, and a result that comes late changes
    nothing. A batch writes only its own pages; every ``compact_every`` batches the table is written
    anew. A stopped run goes on from ``root``, and replayed batches change nothing.
    """
    root = root or work_path(spark, "link_graph_stream")
    pages = page_links(spark, root)

    def update(batch: DataFrame, batch_id: int) -> None:
        pages.append(graph.newest_results(wire.decode_results(batch), with_content=False), batch_id)
        if (batch_id + 1) % compact_every == 0:
            pages.compact(batch_id + 1)

    messages = read_messages(spark, table_path(folder, "result_queue"), streaming=True,
                             max_per_trigger=max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(update), f"{root}/checkpoint")
    return graph.link_graph(pages.read().where("status = 'Success'"))
