"""Fixed schemas of the crawler's tables and messages (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("queue_partition", T.IntegerType()),
    T.StructField("queue_offset", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
])

FETCH_SNAPSHOT = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

CRAWLED_PAGES = T.StructType([
    T.StructField("source_url", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("http_status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

SEEN_URLS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("first_seen_at", T.TimestampType()),
    T.StructField("content_sha256", T.StringType()),
])

ROBOTS_TXT = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SEED_LIST = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
])

QUEUE_LOG = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("queue_partition", T.IntegerType()),
    T.StructField("queue_offset", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("client_id", T.StringType()),
])

HTTP_EXCHANGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status_code", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

# Decoded crawl result, one row per message of the result topic.
RESULT_FIELDS = ["source_url", "status", "http_status_code", "error", "content",
                 "discovered_urls"]

TABLES = {
    "url_queue": MESSAGE,
    "result_queue": MESSAGE,
    "fetch_snapshot": FETCH_SNAPSHOT,
    "crawled_pages": CRAWLED_PAGES,
    "seen_urls": SEEN_URLS,
    "robots_txt": ROBOTS_TXT,
    "seed_list": SEED_LIST,
    "search_log": SEARCH_LOG,
    "queue_log": QUEUE_LOG,
    "http_exchanges": HTTP_EXCHANGES,
    "pages": WEB_PAGES,
    "documents": DOCUMENTS,
}
