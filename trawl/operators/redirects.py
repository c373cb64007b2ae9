"""Follow redirects through an archive of HTTP exchanges by path doubling.

Each redirecting URL points at the next one. Composing that small table with itself gives where two,
four and eight redirects lead, so a limit of ten takes four joins and not one for every hop. Neither
bodies nor queued messages take part; they are joined to the outcome once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.functions import urls
from trawl.operators import crawl
from trawl.session import materialize

REDIRECTS = (301, 302, 303, 307, 308)
MOST = 10


def location(headers: Column) -> Column:
    """The first ``Location`` header, its name in any case; NULL without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == "location"), F.lit(0))["value"]


def next_urls(exchanges: DataFrame) -> DataFrame:
    """``url`` and ``to`` of every URL whose latest answer redirects to a URL that parses."""
    heads = exchanges.select("fetch_id", "url", "fetched_at", "http_status_code",
                             location(F.col("headers")).alias("location"))
    latest = crawl.latest_by_url(heads).where(F.col("http_status_code").isin(*REDIRECTS))
    return crawl.resolve_links(latest.select(F.col("url").alias("from"), "location"), "from", "location").select(
        F.col("from").alias("url"), F.col("url").alias("to"))


def _then(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where ``first`` and, from there, ``second`` lead; a URL that does not redirect stays."""
    further = second.select(F.col("url").alias("to"), F.col("to").alias("further"), F.col("hops").alias("more"))
    return first.join(further, "to", "left").select(
        "url", F.coalesce("further", "to").alias("to"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))


def redirect_ends(exchanges: DataFrame, most: int = MOST) -> DataFrame:
    """Where each redirecting URL ends after at most ``most`` redirects.

    Returns ``url``, ``to`` (the last URL requested), ``hops`` (redirects followed) and ``goes_on``:
    ``to`` redirects again, as in a loop or a chain that is too long.
    """
    power = materialize(next_urls(exchanges).withColumn("hops", F.lit(1)))
    again = power.select(F.col("url").alias("to"), F.lit(True).alias("goes_on"))
    ends = None
    while most:
        if most % 2:
            ends = power if ends is None else _then(ends, power)
        most //= 2
        if most:
            power = materialize(_then(power, power))
    return ends.join(again, "to", "left").select("url", "to", "hops", F.coalesce("goes_on", F.lit(False)).alias("goes_on"))


def crawl_following_redirects(messages: DataFrame, exchanges: DataFrame, most: int = MOST) -> DataFrame:
    """Crawl every decodable message and follow redirects: one result per message, repeats kept.

    The columns are those of ``crawl_pages`` with ``final_url`` (the last URL requested, NULL if the
    source URL does not parse) and ``n_redirects``. A redirect without a usable ``Location`` is the
    final answer, and needing more than ``most`` redirects is a failure. Links are resolved against
    the source URL, as the crawl worker does, and never against the final one.
    """
    asked = crawl.normalize_urls(crawl.decode_url_messages(messages))
    starts = asked.where("url IS NOT NULL").select("url").distinct()
    followed = starts.join(redirect_ends(exchanges, most), "url", "left").select(
        F.col("url").alias("start"), F.coalesce("to", "url").alias("url"),
        F.coalesce("hops", F.lit(0)).alias("n_redirects"), F.coalesce("goes_on", F.lit(False)).alias("goes_on"))
    final = crawl.archived_answers(followed, exchanges).withColumn("found", F.lit(True))
    answers = followed.join(final, "url", "left").select(
        F.col("start").alias("url"), F.col("url").alias("final_url"), "n_redirects",
        F.when(~F.col("goes_on"), F.col("http_status_code")).alias("http_status_code"),
        F.when(~F.col("goes_on"), F.col("body")).alias("body"),
        F.when(F.col("goes_on"), F.lit(f"more than {most} redirects"))
         .when(F.col("found").isNull(), F.lit("not in snapshot")).otherwise(F.col("error")).alias("error"))
    keep = [c for c in messages.columns if c not in ("key", "value")]
    return crawl.results_of(asked, crawl.with_links(answers), *keep, "source_url", "final_url",
                            F.coalesce("n_redirects", F.lit(0)).cast("int").alias("n_redirects"))
