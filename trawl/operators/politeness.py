"""Check past fetches against the robots rules that were in force at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions import urls
from trawl.operators import crawl, ordered, robots


def robots_versions(files: DataFrame) -> DataFrame:
    """Every fetch of a robots file with the time until which it was in force.

    Returns ``version``, the normalized ``origin``, ``since``, ``until`` (NULL for the latest one),
    ``http_status_code`` and ``body``. Of files fetched at the same instant the one with the greater
    origin, as written, counts.
    """
    keyed = files.withColumn("written", F.col("origin")).withColumn("origin", robots.normalize_origin(F.col("origin")))
    one = keyed.where("origin IS NOT NULL").groupBy("origin", "fetched_at").agg(
        F.max_by(F.struct("http_status_code", "body"), "written").alias("file"))
    later = Window.partitionBy("origin").orderBy("fetched_at")
    return one.select(
        F.concat_ws(" ", "origin", F.unix_micros("fetched_at").cast("string")).alias("version"), "origin",
        F.col("fetched_at").alias("since"), F.lead("fetched_at").over(later).alias("until"), "file.*")


def _day(instant: Column) -> Column:
    return F.unix_date(F.to_date(instant))


def in_force(fetches: DataFrame, versions: DataFrame) -> DataFrame:
    """``fetches`` (``origin``, ``fetched_at``) with the ``version`` in force at the time, or NULL.

    An as-of join by origin and day: each version is listed under the days it covers, up to the day of
    the last fetch. The fetches of a hot origin are thus spread over the days.
    """
    last = F.lit(fetches.agg(F.max(_day(F.col("fetched_at")))).first()[0]).cast("int")
    first, end = _day(F.col("since")), F.least(_day(F.col("until")), last)
    listed = versions.where(first <= end).select(
        "version", F.col("origin").alias("__origin"), "since", "until",
        F.explode(F.sequence(first, end)).alias("__day"))
    at = F.col("fetched_at")
    return fetches.join(listed, (F.col("origin") == F.col("__origin")) & (_day(at) == F.col("__day")) & (at >= F.col("since"))
                        & (F.col("until").isNull() | (at < F.col("until"))), "left").drop("__origin", "__day", "since", "until")


def audit_politeness(snapshot: DataFrame, files: DataFrame, agent: str = "crawlbot") -> DataFrame:
    """Fetches of http(s) URLs that robots rules forbade or that came sooner than the crawl delay.

    Only the rules fetched last before a fetch count; without any, it was allowed. ``gap_s`` is the
    time since the origin's previous fetch, in seconds.
    """
    parsed = crawl.normalize_urls(snapshot.select("fetch_id", "fetched_at", F.col("url").alias("raw_url")), "raw_url")
    fetches = parsed.where(urls.is_http(F.col("url"))).select(
        "fetch_id", "url", "fetched_at", urls.url_origin(F.col("url")).alias("origin"))
    paced = ordered.with_previous(fetches, "origin", ["fetched_at", "fetch_id"], F.col("fetched_at"))
    versions = robots_versions(files)
    policies = robots.file_policies(
        versions.select(F.col("version").alias("origin"), "http_status_code", "body"), agent).withColumnRenamed("origin", "version")
    gap = (F.unix_micros("fetched_at") - F.unix_micros("previous")) / 1_000_000
    judged = robots.by_policy(in_force(paced, versions), policies, "version").withColumn("gap_s", gap)
    return judged.select(
        "fetch_id", "url", "origin", (~F.col("allowed")).alias("disallowed"),
        F.coalesce(F.col("gap_s") < F.col("crawl_delay"), F.lit(False)).alias("too_soon"), "gap_s", "crawl_delay",
    ).where("disallowed OR too_soon")
