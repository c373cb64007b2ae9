"""Bring back lost work: URLs that were never answered, and fetches that failed for a while."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.operators import crawl, wire

MESSAGE_ID = ["topic", "queue_partition", "queue_offset"]
RETRY_SECONDS = r"^\s*([0-9]{1,9})\s*$"
# A date as HTTP headers write it, without its weekday: 01 Mar 2026 01:25:55.
HTTP_DATE = r"^\s*[A-Z][a-z]{2}, ([0-9]{2} [A-Z][a-z]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT\s*$"


def unanswered_urls(messages: DataFrame, decoded: DataFrame) -> DataFrame:
    """Queued URLs, as written, with messages that no valid result followed.

    A result answers all messages of exactly its ``source_url`` that were queued no later than
    itself, so the newest result per URL decides. Copies of a message count once. Returns
    ``source_url``, ``n_unanswered``, ``waiting_since`` and ``last_answer_at``.
    """
    answers = wire.valid_results(decoded).groupBy("source_url").agg(
        F.max("enqueued_at").alias("last_answer_at"))
    asked = crawl.decode_url_messages(messages.dropDuplicates(MESSAGE_ID))
    waiting = asked.join(answers, "source_url", "left").where(
        F.col("last_answer_at").isNull() | (F.col("last_answer_at") < F.col("enqueued_at")))
    return waiting.groupBy("source_url").agg(
        F.count("*").alias("n_unanswered"), F.min("enqueued_at").alias("waiting_since"),
        F.max("last_answer_at").alias("last_answer_at"))


def url_messages(urls: DataFrame) -> DataFrame:
    """One URL message for each ``source_url``, keyed by its host (no key without a host)."""
    return crawl.normalize_urls(urls.select("source_url")).select(
        F.col("host").cast("binary").alias("key"), F.col("source_url").cast("binary").alias("value"))


def retry_after(value: Column, received: Column) -> Column:
    """The instant a ``Retry-After`` value names: seconds after ``received``, or an HTTP date."""
    seconds = F.regexp_extract(value, RETRY_SECONDS, 1).try_cast("long")
    date = F.concat(F.nullif(F.regexp_extract(value, HTTP_DATE, 1), F.lit("")), F.lit(" Z"))
    return F.coalesce(received + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")),
                      F.try_to_timestamp(date, F.lit("dd MMM yyyy HH:mm:ss X")))


def retry_schedule(exchanges: DataFrame) -> DataFrame:
    """When to fetch again the URLs whose latest fetch failed for the time being.

    That is a transport failure, a 429 or a 5xx. A host's 429 and 503 answers may name an instant
    in ``Retry-After``; all URLs of the host wait for the latest one. Bodies are not read.
    """
    code = F.col("http_status_code")
    rows = crawl.normalize_urls(
        exchanges.select("fetch_id", F.col("url").alias("raw_url"), "fetched_at", "http_status_code", "headers"),
        "raw_url").where(F.col("url").rlike("^https?://"))
    latest = rows.groupBy("url", "host").agg(F.max_by(
        F.struct("fetched_at", "http_status_code"), F.struct("fetched_at", "fetch_id")).alias("last"))
    due = latest.select("url", "host", "last.*").where(
        code.isNull() | (code == 429) | code.between(500, 599))
    headers = rows.where(code.isin(429, 503)).select("host", "fetched_at", F.explode("headers").alias("header"))
    hints = headers.where(F.lower("header.name") == "retry-after").groupBy("host").agg(
        F.max(retry_after(F.col("header.value"), F.col("fetched_at"))).alias("hint"))
    return due.join(hints, "host", "left").select(
        "url", "host", F.col("fetched_at").alias("failed_at"),
        F.greatest("fetched_at", "hint").alias("not_before"))
