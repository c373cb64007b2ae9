"""Crawl-side jobs over a folder of tables: queue, archive, results, pages.

Each job takes ``(spark, folder)``, reads the tables it needs with their
fixed schemas and returns its result as a DataFrame.  Jobs that publish or
store something write it under a fresh folder in the cluster's checkpoint
folder (``trawl.session.work_path``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import crawl, frontier, live, pages, redirects, wire
from trawl.plans.common import decoded_results, queue_urls, table
from trawl.session import work_path
from trawl.sources.tables import read_messages, table_path

# The instant at which page_table_as_of reconstructs the page table.
AS_OF_INSTANT = "2026-03-08T00:00:00Z"


def read_url_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL-queue message with the fixed message schema."""
    return read_messages(spark, table_path(folder, "url_queue"))


def decode_url_messages(spark: SparkSession, folder: str) -> DataFrame:
    """URL-queue payloads that are present and valid UTF-8, as strings."""
    msgs = crawl.decode_url_messages(table(spark, folder, "url_queue"))
    return msgs.select("queue_partition", "queue_offset", "source_url")


def normalize_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded queue URL with its WHATWG form, host or parse error."""
    return queue_urls(spark, folder).select(
        "queue_partition", "queue_offset", "source_url", "url", "host", "url_error")


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded queue URL looked up in the response archive."""
    fetched = crawl.fetch_pages(queue_urls(spark, folder), table(spark, folder, "fetch_snapshot"))
    return fetched.select("queue_partition", "queue_offset", "source_url",
                          "http_status_code", "body", "error")


def fetch_live_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Live fetching of the whole queue, with the response archive standing in for the web.

    A rehearsal of a live crawl: same grouping by host, start offsets and kept responses, no network.
    """
    asked = live.with_archive(queue_urls(spark, folder), table(spark, folder, "fetch_snapshot"))
    fetched = live.fetch_requests(asked, live.archived_response, work_path(spark, "responses"), ("archived",))
    return fetched.select("queue_partition", "queue_offset", "source_url", "http_status_code", "body", "error")


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived response as Success, HttpError or FetchError."""
    out = crawl.classify_responses(table(spark, folder, "fetch_snapshot"))
    return out.select("fetch_id", "status", "http_status_code", "error", "content")


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """The href of every anchor of each successfully fetched body, in order."""
    pages_df = crawl.successful_pages(table(spark, folder, "fetch_snapshot"))
    return crawl.extract_links(pages_df).select("fetch_id", "pos", "href")


def _pages_with_base(spark: SparkSession, folder: str) -> DataFrame:
    # Spread the bodies over the tasks before the HTML scan.
    snap = crawl.successful_pages(table(spark, folder, "fetch_snapshot")).repartition("fetch_id")
    parsed = crawl.normalize_urls(snap.withColumnRenamed("url", "raw_url"), "raw_url")
    return parsed.withColumnRenamed("url", "base_url")


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted links resolved against their page's URL, fragments removed."""
    based = _pages_with_base(spark, folder).where(F.col("base_url").isNotNull())
    links = crawl.extract_links(based, keep=("fetch_id", "base_url"))
    return crawl.resolve_links(links).select("fetch_id", "pos", "url")


def collect_outlinks(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted distinct resolved links of each successful page."""
    out = crawl.collect_outlinks(_pages_with_base(spark, folder), base="base_url", body="body")
    return out.select("fetch_id", "discovered_urls", F.col("n_links").cast("int"))


def crawl_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One crawl result per decodable queue message, against the archive."""
    results = crawl.crawl_pages(table(spark, folder, "url_queue"),
                                table(spark, folder, "fetch_snapshot"))
    return results.select("queue_partition", "queue_offset", "source_url", "status",
                          "http_status_code", "error", "content", "discovered_urls")


def crawl_following_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """One crawl result per decodable queue message, after following its redirects."""
    results = redirects.crawl_following_redirects(table(spark, folder, "url_queue"),
                                                  table(spark, folder, "http_exchanges"))
    return results.select("queue_partition", "queue_offset", "source_url", "final_url", "n_redirects",
                          "status", "http_status_code", "error", "content", "discovered_urls")


def encode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode the valid decoded results and write them as messages."""
    valid = wire.valid_results(decoded_results(spark, folder))
    messages = wire.encode_results(valid)
    out = work_path(spark, "encode_results")
    messages.write.parquet(out)
    return spark.read.parquet(out)


def crawl_queue_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl worker over the whole queue, publishing keyed JSON results."""
    messages = read_messages(spark, table_path(folder, "url_queue"))
    results = crawl.crawl_pages(messages, table(spark, folder, "fetch_snapshot"))
    encoded = wire.encode_results(results, keep=("queue_partition", "queue_offset"))
    out = work_path(spark, "crawl_results")
    encoded.write.parquet(out)
    return spark.read.parquet(out)


def decode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Typed results; corrupt messages are also written to a quarantine folder."""
    decoded = decoded_results(spark, folder)
    write_quarantine(decoded, work_path(spark, "quarantine"))
    cols = ["queue_partition", "queue_offset", "enqueued_at", "source_url", "status",
            "http_status_code", "error", "content", "discovered_urls", "corrupt"]
    return decoded.select(*cols)


def quarantine_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write every corrupt result message to a quarantine, with what is wrong with it."""
    path = work_path(spark, "quarantine")
    wire.quarantine(table(spark, folder, "result_queue")).write.parquet(path)
    return spark.read.parquet(path)


def write_quarantine(decoded: DataFrame, path: str) -> None:
    """Write the corrupt result messages with their raw value and position."""
    wire.corrupt_results(decoded).select(
        "topic", "queue_partition", "queue_offset", "enqueued_at", "corrupt"
    ).write.parquet(path)


def page_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The page table of the last load, or None before the first one."""
    try:
        return table(spark, folder, "crawled_pages")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _new_version(spark: SparkSession, merged: DataFrame, root: str) -> DataFrame:
    merged.write.parquet(f"{root}/version=1")
    return spark.read.parquet(f"{root}/version=1").select(*pages.PAGE_COLUMNS)


def upsert_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every valid result into the page table, newest write winning, and write the
    result as a new version. A missing page table is created."""
    changes = pages.page_changes(decoded_results(spark, folder))
    return _new_version(spark, pages.upsert_pages(page_table(spark, folder), changes),
                        work_path(spark, "page_table"))


def store_results(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the result topic, quarantine corrupt messages and write the
    upserted page table as a new version next to the one it read."""
    decoded = decoded_results(spark, folder)
    root = work_path(spark, "page_table")
    write_quarantine(decoded, f"{root}/quarantine")
    merged = pages.upsert_pages(page_table(spark, folder), pages.page_changes(decoded))
    return _new_version(spark, merged, root)


def page_table_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The page table as it stood just before ``AS_OF_INSTANT``."""
    return pages.page_table_as_of(table(spark, folder, "crawled_pages"),
                                  decoded_results(spark, folder), AS_OF_INSTANT).select(
        *pages.PAGE_COLUMNS)


def content_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each re-fetch of a URL with its predecessor's outcome and a change flag."""
    return pages.content_changes(table(spark, folder, "fetch_snapshot"))


def store_content(spark: SparkSession, folder: str) -> DataFrame:
    """Write bodies to a content store keyed by URL hash and the page rows
    pointing at them; return the store as read back."""
    store, rows = pages.store_content(table(spark, folder, "crawled_pages"))
    root = work_path(spark, "content_store")
    pages.write_content_store(store, f"{root}/bodies")
    rows.write.parquet(f"{root}/pages")
    return spark.read.parquet(f"{root}/bodies").select("content_key", "source_url", "content")


def crawl_status_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, the latest outcome of its URLs and successful bytes."""
    return pages.crawl_status_by_host(table(spark, folder, "fetch_snapshot"))


def filter_unseen_content(spark: SparkSession, folder: str) -> DataFrame:
    """Successful fetches whose body hash was never seen before."""
    return pages.filter_unseen_content(table(spark, folder, "fetch_snapshot"),
                                       table(spark, folder, "seen_urls"))


def duplicate_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies served verbatim under two or more URLs."""
    return pages.duplicate_content_groups(table(spark, folder, "fetch_snapshot"),
                                          table(spark, folder, "seen_urls"))


def url_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical URLs that the queue spells in two or more ways."""
    return pages.url_alias_groups(queue_urls(spark, folder))


def approx_distinct_urls_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and estimated distinct URLs per queued host."""
    return frontier.approx_distinct_per_host(queue_urls(spark, folder))


# DuckDB SQL stating what each job returns (tables as views under their names), used by the tests.

READ_URL_QUEUE_SQL = """
SELECT key, value, topic, queue_partition, queue_offset, enqueued_at FROM url_queue
"""

DECODE_URL_MESSAGES_SQL = """
SELECT queue_partition, queue_offset, decode(value) AS source_url
FROM url_queue
WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL
"""

CLASSIFY_RESPONSES_SQL = """
SELECT fetch_id,
       CASE WHEN http_status_code IS NULL THEN 'FetchError'
            WHEN http_status_code BETWEEN 200 AND 299 THEN 'Success'
            ELSE 'HttpError' END AS status,
       http_status_code,
       CASE WHEN http_status_code IS NULL THEN 'Request error: ' || coalesce(error, '') END AS error,
       CASE WHEN http_status_code BETWEEN 200 AND 299 THEN coalesce(body, '') END AS content
FROM fetch_snapshot
"""

# Decoded result messages with the wire format's type rules.
DECODE_RESULTS_SQL = """
WITH texts AS (
  SELECT queue_partition, queue_offset, enqueued_at, try(decode(value)) AS txt FROM result_queue),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS v FROM texts),
checked AS (
  SELECT *,
    json_type(v) = 'OBJECT'
    AND json_type(v, '$.source_url') IS NOT DISTINCT FROM 'VARCHAR'
    AND (
      (json_type(v, '$.status') = 'VARCHAR' AND v ->> '$.status' = 'Success')
      OR (json_type(v, '$.status') = 'OBJECT' AND len(json_keys(v, '$.status')) = 1
          AND json_keys(v, '$.status')[1] = 'HttpError'
          AND json_type(v, '$.status.HttpError') IN ('UBIGINT', 'BIGINT')
          AND try_cast(v ->> '$.status.HttpError' AS BIGINT) BETWEEN 0 AND 65535)
      OR (json_type(v, '$.status') = 'OBJECT' AND len(json_keys(v, '$.status')) = 1
          AND json_keys(v, '$.status')[1] = 'FetchError'
          AND json_type(v, '$.status.FetchError') = 'VARCHAR'))
    AND (json_type(v, '$.content') IS NULL OR json_type(v, '$.content') IN ('NULL', 'VARCHAR'))
    AND json_type(v, '$.discovered_urls') IS NOT DISTINCT FROM 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(v, '$.discovered_urls[*]'),
                                              lambda x: json_type(x) = 'VARCHAR')), true)
    AS valid
  FROM parsed)
SELECT queue_partition, queue_offset, enqueued_at,
       CASE WHEN valid THEN v ->> '$.source_url' END AS source_url,
       CASE WHEN valid THEN CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN 'Success'
                                 WHEN json_keys(v, '$.status')[1] = 'HttpError' THEN 'HttpError'
                                 ELSE 'FetchError' END END AS status,
       CASE WHEN valid AND json_keys(v, '$.status')[1] = 'HttpError'
            THEN (v ->> '$.status.HttpError')::INTEGER END AS http_status_code,
       CASE WHEN valid AND json_keys(v, '$.status')[1] = 'FetchError'
            THEN v ->> '$.status.FetchError' END AS error,
       CASE WHEN valid THEN v ->> '$.content' END AS content,
       CASE WHEN valid THEN json_extract_string(v, '$.discovered_urls[*]') END AS discovered_urls,
       CASE WHEN NOT coalesce(valid, false) THEN txt END AS corrupt
FROM checked
"""

_PAGE_UPSERT_SQL = """
WITH decoded AS ({decoded}),
changes AS (
  SELECT source_url,
         CASE WHEN status = 'Success' THEN content END AS content,
         CASE WHEN status = 'Success' THEN 200
              WHEN status = 'HttpError' THEN http_status_code END AS http_status_code,
         enqueued_at AS fetched_at, queue_offset AS seq, 1 AS is_change, queue_partition
  FROM decoded WHERE corrupt IS NULL AND status IS NOT NULL {change_filter}),
current_rows AS (
  SELECT source_url, content, http_status_code, fetched_at, seq, 0 AS is_change,
         -1 AS queue_partition
  FROM crawled_pages {current_filter}),
all_rows AS (SELECT * FROM changes UNION ALL SELECT * FROM current_rows)
SELECT source_url, content, http_status_code, fetched_at, seq
FROM all_rows
QUALIFY row_number() OVER (PARTITION BY source_url
                           ORDER BY fetched_at DESC, seq DESC, is_change DESC,
                                    queue_partition DESC) = 1
"""

UPSERT_PAGES_SQL = _PAGE_UPSERT_SQL.format(decoded=DECODE_RESULTS_SQL, change_filter="",
                                           current_filter="")

PAGE_TABLE_AS_OF_SQL = _PAGE_UPSERT_SQL.format(
    decoded=DECODE_RESULTS_SQL,
    change_filter="AND enqueued_at < TIMESTAMPTZ '2026-03-08 00:00:00+00'",
    current_filter="WHERE fetched_at < TIMESTAMPTZ '2026-03-08 00:00:00+00'")

STORE_CONTENT_SQL = """
SELECT sha256(source_url) AS content_key, source_url, content
FROM crawled_pages WHERE content IS NOT NULL
"""

FILTER_UNSEEN_CONTENT_SQL = """
WITH pages AS (
  SELECT fetch_id, url, fetched_at, sha256(coalesce(body, '')) AS content_sha256
  FROM fetch_snapshot WHERE http_status_code BETWEEN 200 AND 299),
fresh AS (
  SELECT * FROM pages
  WHERE content_sha256 NOT IN (SELECT content_sha256 FROM seen_urls
                               WHERE content_sha256 IS NOT NULL))
SELECT fetch_id, url, content_sha256 FROM fresh
QUALIFY row_number() OVER (PARTITION BY content_sha256 ORDER BY fetched_at, fetch_id) = 1
"""
