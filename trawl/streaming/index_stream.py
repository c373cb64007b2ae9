"""Maintaining the search index incrementally from the result stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import crawl, index, wire
from trawl.session import work_path
from trawl.sources.tables import read_messages, table_path
from trawl.streaming.runner import read_head, run_available, write_version


def batch_documents(batch: DataFrame) -> DataFrame:
    """Document versions of one micro-batch of result messages.

    Per normalized URL the batch's newest valid result counts; a failure or a
    success without content is a tombstone (``dead``).
    """
    valid = crawl.normalize_urls(wire.valid_results(wire.decode_results(batch)), "source_url")
    valid = valid.where(F.col("url").isNotNull())
    newest = valid.groupBy("url").agg(F.max_by(
        F.struct("status", "content", "enqueued_at", "queue_offset"),
        F.struct("enqueued_at", "queue_offset", "queue_partition")).alias("r"))
    rows = newest.select(F.col("url").alias("doc_id"), "r.*")
    alive = (F.col("status") == "Success") & F.col("content").isNotNull()
    rows = rows.withColumn("dead", ~alive).withColumn("page", F.when(alive, F.col("content")))
    return index.extract_text(rows, "page")


def batch_segment(docs: DataFrame, segment: int) -> index.Index:
    """Index a batch's document versions as a segment.  Versions are ordered
    by message time and offset, so a late message never replaces a newer one."""
    return index.build_index(docs, index.indexed_text(), "doc_id", segment=segment,
                             version_ts="enqueued_at", version_seq="queue_offset",
                             tombstone=F.col("dead"))


def _write_segment(ix: index.Index, path: str) -> None:
    ix.postings.write.mode("overwrite").parquet(f"{path}/postings")
    ix.doc_stats.write.mode("overwrite").parquet(f"{path}/doc_stats")
    ix.doc_terms.write.mode("overwrite").parquet(f"{path}/doc_terms")


def _read_state(spark: SparkSession, root: str, version: int) -> index.Index:
    base = f"{root}/state/v{version:012d}"
    return index.Index(spark.read.parquet(f"{base}/postings"),
                       spark.read.parquet(f"{base}/doc_stats"),
                       spark.read.parquet(f"{base}/doc_terms"), None, None)


def index_results_stream(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Add one index segment per micro-batch and publish the merged index.

    Segment ``b`` holds batch ``b`` (tombstones included) and is overwritten
    on replay.  The merged state after batch ``b`` is the state after batch
    ``b - 1`` merged with segment ``b`` (newest version per document wins),
    so a batch reads the live index and its own segment, not all history.
    The state keeps tombstones among its document versions, so a late, older
    result cannot bring back a removed page; the published ``doc_stats`` and
    statistics leave them out.  Returns the merged postings.
    """
    root = root or work_path(spark, "index_results_stream")

    def add_segment(batch: DataFrame, batch_id: int) -> None:
        docs = batch_documents(batch).persist()
        segment_path = f"{root}/segments/s{batch_id:012d}"
        _write_segment(batch_segment(docs, batch_id), segment_path)
        docs.unpersist()
        segment = index.Index(spark.read.parquet(f"{segment_path}/postings"),
                              spark.read.parquet(f"{segment_path}/doc_stats"),
                              spark.read.parquet(f"{segment_path}/doc_terms"), None, None)
        parts = [segment] if batch_id == 0 else [_read_state(spark, root, batch_id - 1), segment]
        merged = index.merge_indexes(*parts)
        _write_segment(merged, f"{root}/state/v{batch_id:012d}")
        state = _read_state(spark, root, batch_id)
        published = index.merge_indexes(state)
        write_version(published.term_stats, f"{root}/merged/term_stats", batch_id)
        write_version(published.corpus_stats, f"{root}/merged/corpus_stats", batch_id)
        write_version(state.doc_stats.where(F.col("dl").isNotNull()),
                      f"{root}/merged/doc_stats", batch_id)
        write_version(state.postings, f"{root}/merged/postings", batch_id)

    messages = read_messages(spark, table_path(folder, "result_queue"), streaming=True,
                             max_per_trigger=max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(add_segment), f"{root}/checkpoint")
    postings = read_head(spark, f"{root}/merged/postings")
    if postings is None:
        return spark.createDataFrame([], "term string, doc_id string, tf int, dl int")
    return postings.select("term", "doc_id", "tf", "dl")
