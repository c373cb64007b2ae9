"""The crawl worker as DataFrame operators.

A URL message is decoded, parsed as a URL, looked up in the response archive
(or fetched), classified as ``Success`` / ``HttpError`` / ``FetchError`` and,
for successes, its anchors are extracted and resolved into the set of
discovered URLs.  ``crawl_pages`` chains them without any aggregation, so the
same plan runs on a batch or a streaming input and keeps exactly one result
per input message.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.session import in_small_batches, materialize
from trawl.functions import html_columns, markup, urls, weburl

NOT_IN_SNAPSHOT = "Request error: not in snapshot"
REQUEST_ERROR = "Request error: "


def decode_url_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose value is present and valid UTF-8, as ``source_url``.

    The string is the payload exactly (not trimmed); the key plays no part.
    Other message columns pass through, minus ``key`` and ``value``.
    """
    text = F.col("value").cast("string")
    rest = [c for c in messages.columns if c not in ("key", "value")]
    return (messages
            .where(F.col("value").isNotNull() & F.is_valid_utf8(text))
            .select(*rest, text.alias("source_url")))


def normalize_urls(df: DataFrame, col: str = "source_url") -> DataFrame:
    """Add ``url``, ``host`` and ``url_error`` from parsing ``col`` as a URL."""
    parsed = "__parsed"
    return (df.withColumn(parsed, urls.normalize_url(F.col(col)))
              .withColumn("url", F.col(f"{parsed}.url"))
              .withColumn("host", F.col(f"{parsed}.host"))
              .withColumn("url_error", F.col(f"{parsed}.error"))
              .drop(parsed))


def latest_by_url(snapshot: DataFrame, order: tuple[str, ...] = ("fetched_at", "fetch_id"),
                  url_col: str = "url") -> DataFrame:
    """One archive row per normalized URL: the one greatest by ``order``.

    Rows whose URL does not parse are dropped.  Returns the original columns
    with ``url`` replaced by its normalized form and ``raw_url`` holding the
    spelling as written.  ``max_by`` is a partial aggregate, so a URL fetched
    very often is combined map-side before the shuffle.
    """
    cols = [c for c in snapshot.columns if c != url_col]
    keyed = (normalize_urls(snapshot.withColumnRenamed(url_col, "raw_url"), "raw_url")
             .where(F.col("url").isNotNull()))
    row = F.struct(*[F.col(c) for c in cols + ["raw_url"]])
    best = keyed.groupBy("url").agg(
        F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("r"))
    return best.select("url", *[F.col(f"r.{c}").alias(c) for c in cols + ["raw_url"]])


def archive_heads(snapshot: DataFrame) -> DataFrame:
    """The latest answer of each normalized URL, without its body: ``url``, ``fetch_id``,
    ``http_status_code`` and ``error``.  Bodies take no part in finding the latest row."""
    return latest_by_url(snapshot.select("fetch_id", "url", "fetched_at", "http_status_code", "error")
                         ).select("url", "fetch_id", "http_status_code", "error")


def archived_links(snapshot: DataFrame) -> DataFrame:
    """The latest answer of each normalized URL with its links and without its body: ``url``,
    ``http_status_code``, ``error`` and ``discovered_urls``.

    Bodies are scanned where they are read and never moved, which pays when the same archive is
    asked for links many times.
    """
    pages = normalize_urls(snapshot.withColumnRenamed("url", "raw_url"), "raw_url").where(F.col("url").isNotNull())
    row = F.struct("http_status_code", "error", "discovered_urls")
    return with_links(pages).groupBy("url").agg(
        F.max_by(row, F.struct("fetched_at", "fetch_id")).alias("r")).select("url", "r.*")


def archived_answers(urls_df: DataFrame, snapshot: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """The latest archived answer of each URL in ``urls_df``: ``url``, ``http_status_code``,
    ``body`` and ``error``, one row per URL.

    Only bodies of these URLs are joined.  The small rows are dealt out over all tasks first, so
    that work on the bodies is spread even if the archive is one file.  ``heads`` (from
    ``archive_heads``) may be passed when the same archive is used many times.
    """
    heads = archive_heads(snapshot) if heads is None else heads
    tasks = int(snapshot.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = heads.join(urls_df.select("url"), "url", "left_semi").repartition(tasks, "fetch_id")
    return wanted.join(snapshot.select("fetch_id", "body"), "fetch_id").select(
        "url", "http_status_code", "body", "error")


def with_answers(urls_df: DataFrame, answers: DataFrame) -> DataFrame:
    """Give every row of ``urls_df`` the answer of its URL; no row is lost or repeated.

    ``urls_df`` carries ``url`` and ``url_error`` from ``normalize_urls``.  An unparsable URL keeps
    its parse error; a URL without an answer gets ``Request error: not in snapshot``; a transport
    failure gets ``Request error: <reason>``.  Other columns of ``answers`` are kept.
    """
    named = answers.select(F.col("url").alias("__url"), F.col("http_status_code").alias("__code"),
                           F.col("error").alias("__error"),
                           *[c for c in answers.columns if c not in ("url", "http_status_code", "error")])
    # Unparsable URLs match nothing; a key of their own keeps them from meeting in one task.
    key = F.coalesce(F.col("url"), F.xxhash64(*urls_df.columns).cast("string"))
    joined = urls_df.join(named, key == F.col("__url"), "left")
    error = (F.when(F.col("url_error").isNotNull(), F.col("url_error"))
              .when(F.col("__url").isNull(), F.lit(NOT_IN_SNAPSHOT))
              .when(F.col("__code").isNull(),
                    F.concat(F.lit(REQUEST_ERROR), F.coalesce(F.col("__error"), F.lit("")))))
    return (joined.withColumn("http_status_code", F.col("__code")).withColumn("error", error)
                  .drop("__url", "__code", "__error"))


def fetch_pages(urls_df: DataFrame, snapshot: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Look every URL up in the response archive; no retry.

    Adds ``http_status_code``, ``body`` and ``error``; see ``with_answers``.
    """
    return with_answers(urls_df, archived_answers(urls_df, snapshot, heads))


def status_of(code: Column) -> Column:
    """``Success`` for 2xx, ``HttpError`` for other codes, ``FetchError`` for NULL."""
    return (F.when(code.isNull(), F.lit("FetchError"))
             .when(code.between(200, 299), F.lit("Success"))
             .otherwise(F.lit("HttpError")))


def classify(df: DataFrame) -> DataFrame:
    """Add ``status`` and ``content`` to responses with ``http_status_code``,
    ``body`` and a full ``error`` text.  Only successes keep content (a NULL
    body reads as empty); ``error`` is kept for ``FetchError`` only."""
    status = status_of(F.col("http_status_code"))
    return (df.withColumn("status", status)
              .withColumn("content", F.when(status == "Success", F.coalesce(F.col("body"), F.lit(""))))
              .withColumn("error", F.when(status == "FetchError", F.col("error"))))


def classify_responses(snapshot: DataFrame) -> DataFrame:
    """Classify archived responses; a transport failure reads as
    ``Request error: <reason>``."""
    with_error = snapshot.withColumn(
        "error",
        F.when(F.col("http_status_code").isNull(),
               F.concat(F.lit(REQUEST_ERROR), F.coalesce(F.col("error"), F.lit("")))))
    return classify(with_error)


def successful_pages(snapshot: DataFrame) -> DataFrame:
    """Archive rows with a 2xx status and a body: the pages that have links."""
    return snapshot.where(F.col("http_status_code").between(200, 299) & F.col("body").isNotNull())


def extract_links(pages: DataFrame, body: str = "body", keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """One row per ``a[href]`` element: ``pos`` (0-based) and ``href``."""
    return (in_small_batches(pages).select(*keep, F.posexplode(html_columns.anchor_hrefs(F.col(body))).alias("pos", "href"))
                 .withColumn("pos", F.col("pos").cast("int")))


def resolve_links(links: DataFrame, base: str = "base_url", href: str = "href") -> DataFrame:
    """Resolve ``href`` against the normalized ``base``; drop failures.

    Adds ``url`` (no fragment), ``url_host`` and ``url_scheme``.
    """
    resolved = "__resolved"
    return (links.withColumn(resolved, urls.resolve_url(F.col(base), F.col(href)))
                 .where(F.col(f"{resolved}.url").isNotNull())
                 .withColumn("url", F.col(f"{resolved}.url"))
                 .withColumn("url_host", F.col(f"{resolved}.host"))
                 .withColumn("url_scheme", F.col(f"{resolved}.scheme"))
                 .drop(resolved))


def _page_links(bases: pd.Series, bodies: pd.Series) -> pd.Series:
    out = []
    for base, body in zip(bases, bodies):
        if base is None or body is None:
            out.append(None)
            continue
        found = []
        for href in markup.anchor_hrefs(body):
            url = weburl.resolve(base, href)[0]
            if url is not None:
                found.append(url)
        out.append(found)
    return pd.Series(out, dtype=object)


# Spark would push filters on the links below the scan and run it again for them.
_outlinks_udf = F.pandas_udf(_page_links, T.ArrayType(T.StringType())).asNondeterministic()


def outlinks(base: Column, body: Column) -> Column:
    """Sorted distinct resolved links of ``body`` against ``base``.

    One Python pass per page does the HTML scan and the resolution together,
    so collecting a page's links needs no shuffle.  NULL when ``body`` is NULL.
    """
    return F.array_sort(F.array_distinct(_outlinks_udf(base, body)))


def collect_outlinks(pages: DataFrame, base: str = "base_url", body: str = "body") -> DataFrame:
    """Add ``discovered_urls`` (sorted, distinct, never NULL) and ``n_links``."""
    found = F.coalesce(outlinks(F.col(base), F.col(body)), F.array().cast("array<string>"))
    return (in_small_batches(pages).withColumn("discovered_urls", found)
                 .withColumn("n_links", F.size("discovered_urls")))


def with_links(answers: DataFrame, base: str = "url") -> DataFrame:
    """Add ``discovered_urls``: the links of successful answers, resolved against ``base``."""
    success = status_of(F.col("http_status_code")) == "Success"
    return in_small_batches(answers).withColumn("discovered_urls", outlinks(
        F.when(success, F.col(base)), F.when(success, F.col("body"))))


def results_of(asked: DataFrame, answers: DataFrame, *columns: str) -> DataFrame:
    """One crawl result for each row of ``asked``: ``columns``, ``status``, ``http_status_code``,
    ``error``, ``content`` and ``discovered_urls`` (empty, never NULL)."""
    return classify(with_answers(asked, answers)).select(
        *columns, "status", "http_status_code", "error", "content",
        F.coalesce("discovered_urls", F.array().cast("array<string>")).alias("discovered_urls"))


def crawl_pages(messages: DataFrame, snapshot: DataFrame | None = None,
                fetcher: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] | None = None,
                heads: DataFrame | None = None) -> DataFrame:
    """Crawl every decodable message: one result per message, repeats kept.

    Fetches come from the archive ``snapshot`` or, when given, from
    ``fetcher`` (see ``fetch_live``).  Output columns: the message columns
    except key/value, then ``source_url`` (verbatim), ``status``,
    ``http_status_code``, ``error``, ``content`` and ``discovered_urls``
    (resolved against the source URL; empty unless ``Success``).  Each page is
    scanned for links once, however many messages ask for it.
    """
    asked = normalize_urls(decode_url_messages(messages))
    answers = live_answers(asked, fetcher) if fetcher else archived_answers(asked, snapshot, heads)
    keep = [c for c in messages.columns if c not in ("key", "value")]
    return results_of(asked, with_links(answers), *keep, "source_url")


FETCH_SCHEMA = "url string, http_status_code int, body string, error string"


def paced(fetch_one: Callable[[str], tuple[int | None, str | None, str | None]]
          ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turn ``fetch_one(url) -> (status, body, error)`` into a batch fetcher.

    Within a task, URLs are fetched in order of ``offset_s`` and none starts
    before its offset (seconds from the task's start), so the spacing that
    ``limit_per_host`` assigned to a host is kept.  A raised exception
    becomes a transport error for that URL; there is no retry.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time
        start = time.monotonic()
        for batch in batches:
            if "offset_s" in batch.columns:
                batch = batch.sort_values("offset_s", kind="stable")
            rows = []
            for row in batch.itertuples(index=False):
                wait = float(getattr(row, "offset_s", 0.0) or 0.0) - (time.monotonic() - start)
                if wait > 0:
                    time.sleep(wait)
                try:
                    code, body, error = fetch_one(row.url)
                except Exception as exc:
                    code, body, error = None, None, str(exc) or type(exc).__name__
                rows.append((row.url, code, body, error))
            yield pd.DataFrame(rows, columns=["url", "http_status_code", "body", "error"])
    return run


def live_answers(urls_df: DataFrame,
                 fetcher: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                 partitions: int | None = None) -> DataFrame:
    """Fetch distinct URLs with a caller-supplied function on the executors.

    ``fetcher`` receives batches with ``url`` (and ``offset_s`` when the
    input has it, as from ``limit_per_host``) and yields batches of ``url,
    http_status_code, body, error`` (error NULL on success); ``paced`` builds
    one from a per-URL function.  URLs are grouped by host so one task talks
    to one host at a time.  Fetching has side effects, so the responses are
    materialized once (a task retry refetches only that task's URLs).
    """
    cols = ["url", "host"] + (["offset_s"] if "offset_s" in urls_df.columns else [])
    targets = urls_df.where(F.col("url").isNotNull()).select(*cols).dropDuplicates(["url"])
    targets = targets.repartition(partitions, "host") if partitions else targets.repartition("host")
    order = ["host"] + (["offset_s"] if "offset_s" in cols else []) + ["url"]
    feed = targets.sortWithinPartitions(*order).select(*[c for c in cols if c != "host"])
    return materialize(feed.mapInPandas(fetcher, FETCH_SCHEMA))


def fetch_live(urls_df: DataFrame,
               fetcher: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               partitions: int | None = None) -> DataFrame:
    """Fetch live what ``fetch_pages`` looks up in the archive; see ``live_answers``."""
    return with_answers(urls_df, live_answers(urls_df, fetcher, partitions))
