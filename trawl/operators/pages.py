"""The page table and the response archive: upserts, history and content.

The page table is keyed by the verbatim ``source_url``.  An upsert never
mixes columns of two writes: each key keeps the whole row that is greatest by
``(fetched_at, seq, is_change, queue_partition)``, taken with ``max_by`` over a
struct, which Spark combines map-side before the shuffle so a hot key is not
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.operators import crawl, ordered, wire

PAGE_COLUMNS = ["source_url", "content", "http_status_code", "fetched_at", "seq"]


def page_changes(decoded: DataFrame) -> DataFrame:
    """Page-table rows written by valid decoded results.

    ``http_status_code`` is the HttpError code, 200 for Success and NULL for
    FetchError; content is kept for Success only; ``fetched_at`` is the
    message time and ``seq`` its offset.
    """
    valid = wire.valid_results(decoded)
    code = (F.when(F.col("status") == "Success", F.lit(200))
             .when(F.col("status") == "HttpError", F.col("http_status_code")))
    return valid.select(
        "source_url",
        F.when(F.col("status") == "Success", F.col("content")).alias("content"),
        code.cast("int").alias("http_status_code"),
        F.col("enqueued_at").alias("fetched_at"),
        F.col("queue_offset").alias("seq"),
        F.lit(1).alias("is_change"),
        F.col("queue_partition"),
    )


def upsert_pages(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge change rows into the page table; the newest write per key wins.

    ``current`` may be None (the table does not exist yet).  Ties on
    ``(fetched_at, seq)`` go to a change over a current row, then to the
    greater queue partition; exact repeats are harmless.  Applying the same
    changes twice gives the same table.  A ``current`` that carries
    ``is_change`` and ``queue_partition`` (an earlier result of this
    function) keeps its rows' original tie-break.
    """
    parts = [changes.select(*PAGE_COLUMNS, "is_change", "queue_partition")]
    if current is not None:
        if "is_change" in current.columns:
            parts.append(current.select(*PAGE_COLUMNS, "is_change", "queue_partition"))
        else:
            parts.append(current.select(*PAGE_COLUMNS, F.lit(0).alias("is_change"),
                                        F.lit(-1).alias("queue_partition")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    order = F.struct("fetched_at", "seq", "is_change", "queue_partition")
    row = F.struct(*[c for c in PAGE_COLUMNS if c != "source_url"])
    best = rows.groupBy("source_url").agg(F.max_by(F.struct(row, order), order).alias("r"))
    return best.select("source_url", *[F.col(f"r.col1.{c}").alias(c) for c in PAGE_COLUMNS[1:]],
                       F.col("r.col2.is_change").alias("is_change"),
                       F.col("r.col2.queue_partition").alias("queue_partition"))


def page_table_as_of(current: DataFrame, decoded: DataFrame, instant) -> DataFrame:
    """The page table as it stood just before ``instant``."""
    ts = F.lit(instant).cast("timestamp")
    return upsert_pages(current.where(F.col("fetched_at") < ts),
                        page_changes(decoded.where(F.col("enqueued_at") < ts)))


def store_content(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bodies out of the page table into a content store.

    Returns ``(store, pages_with_key)``: the store has ``content_key`` (the
    lower-case hex SHA-256 of the URL's UTF-8 bytes), ``source_url`` and
    ``content`` for every page with content; the page rows carry
    ``content_key`` (NULL without content) instead of ``content``.
    """
    key = F.sha2(F.col("source_url"), 256)
    store = (pages.where(F.col("content").isNotNull())
                  .select(key.alias("content_key"), "source_url", "content"))
    rows = pages.select(
        *[c for c in pages.columns if c != "content"],
        F.when(F.col("content").isNotNull(), key).alias("content_key"))
    return store, rows


def write_content_store(store: DataFrame, path: str, prefix_len: int = 2) -> None:
    """Write the store partitioned by the first characters of the key, so a
    read by key touches one folder.  Large folders are written by several tasks;
    ``path`` must not exist yet."""
    (store.withColumn("key_prefix", F.substring("content_key", 1, prefix_len))
          .hint("rebalance", F.col("key_prefix"))
          .write.partitionBy("key_prefix").parquet(path))


def read_content(spark, path: str, keys: DataFrame) -> DataFrame:
    """Read stored bodies back for ``keys`` (a ``content_key`` column)."""
    store = spark.read.parquet(path)
    wanted = keys.select("content_key").distinct().withColumn(
        "key_prefix", F.substring("content_key", 1, 2))
    return store.join(wanted, ["key_prefix", "content_key"], "inner").drop("key_prefix")


def classified_snapshot(snapshot: DataFrame) -> DataFrame:
    """The archive with normalized ``url`` (unparsable rows dropped), and
    ``status``, ``content`` and ``error`` from classification."""
    return (crawl.classify_responses(
        crawl.normalize_urls(snapshot.withColumnRenamed("url", "raw_url"), "raw_url"))
        .where(F.col("url").isNotNull()))


def content_changes(snapshot: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each re-fetch of a URL with its predecessor's outcome.

    ``changed`` is true/false when both fetches succeeded (exact content
    comparison, done on SHA-256 digests so only 32 bytes per row move), NULL
    otherwise.

    A URL fetched very often does not sit in one task; see ``ordered.with_previous``.
    """
    rows = classified_snapshot(snapshot).select(
        "url", "fetch_id", "fetched_at", "status",
        F.when(F.col("status") == "Success", F.sha2(F.col("content"), 256)).alias("digest"))
    value = F.struct("fetch_id", "status", "digest")
    out = ordered.with_previous(rows, "url", ["fetched_at", "fetch_id"], value, partitions).where("previous IS NOT NULL")
    both = (F.col("status") == "Success") & (F.col("previous.status") == "Success")
    return out.select("url", "fetch_id", F.col("previous.fetch_id").alias("prev_fetch_id"), "status",
                      F.col("previous.status").alias("prev_status"),
                      F.when(both, F.col("digest") != F.col("previous.digest")).alias("changed"))


def crawl_status_by_host(snapshot: DataFrame) -> DataFrame:
    """Per host: URLs by latest outcome, bytes of successful content and the
    latest fetch time."""
    sized = snapshot.select("fetch_id", "url", "fetched_at", "http_status_code",
                            F.octet_length("body").alias("n_bytes"))
    latest = crawl.normalize_urls(crawl.latest_by_url(sized), "url").withColumn(
        "status", crawl.status_of(F.col("http_status_code")))
    return latest.groupBy("host").agg(
        F.count("*").alias("n_urls"),
        F.count_if(F.col("status") == "Success").alias("n_success"),
        F.count_if(F.col("status") == "HttpError").alias("n_http_error"),
        F.count_if(F.col("status") == "FetchError").alias("n_fetch_error"),
        F.coalesce(F.sum(F.when(F.col("status") == "Success",
                                F.col("n_bytes"))), F.lit(0)).cast("long")
         .alias("success_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def filter_unseen_content(snapshot: DataFrame, seen: DataFrame) -> DataFrame:
    """Successful fetches whose content hash is new: not in the seen set and
    the first fetch of that hash by ``(fetched_at, fetch_id)``."""
    pages = (crawl.classify_responses(snapshot)
             .where(F.col("status") == "Success")
             .select("fetch_id", "url", "fetched_at",
                     F.sha2(F.col("content"), 256).alias("content_sha256")))
    known = seen.where(F.col("content_sha256").isNotNull()).select("content_sha256").distinct()
    fresh = pages.join(known, "content_sha256", "left_anti")
    first = fresh.groupBy("content_sha256").agg(
        F.min_by(F.struct("fetch_id", "url"), F.struct("fetched_at", "fetch_id")).alias("r"))
    return first.select(F.col("r.fetch_id").alias("fetch_id"), F.col("r.url").alias("url"),
                        "content_sha256")


def duplicate_content_groups(snapshot: DataFrame, seen: DataFrame) -> DataFrame:
    """Non-empty bodies served verbatim under two or more normalized URLs."""
    pages = (classified_snapshot(snapshot)
             .where((F.col("status") == "Success") & (F.length("content") > 0))
             .select("url", F.sha2(F.col("content"), 256).alias("content_sha256")))
    per_url = pages.groupBy("content_sha256", "url").agg(F.count("*").alias("n"))
    groups = per_url.groupBy("content_sha256").agg(
        F.count("*").alias("n_urls"),
        F.array_sort(F.collect_list("url")).alias("urls"),
        F.sum("n").cast("long").alias("n_fetches"),
    ).where(F.col("n_urls") >= 2)
    known = (seen.where(F.col("content_sha256").isNotNull())
                 .select("content_sha256").distinct()
                 .withColumn("in_seen_set", F.lit(True)))
    return (groups.join(known, "content_sha256", "left")
                  .withColumn("in_seen_set", F.coalesce("in_seen_set", F.lit(False))))


def url_alias_groups(normalized: DataFrame) -> DataFrame:
    """Canonical URLs written in two or more different ways in the queue."""
    spellings = (normalized.where(F.col("url").isNotNull())
                 .groupBy("url", "source_url").agg(F.count("*").alias("n")))
    return (spellings.groupBy("url").agg(
        F.count("*").alias("n_spellings"),
        F.array_sort(F.collect_list("source_url")).alias("spellings"),
        F.sum("n").cast("long").alias("n_messages"))
        .where(F.col("n_spellings") >= 2))
