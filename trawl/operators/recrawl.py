"""When to visit pages again: how often each page changes, and what was probably missed since.

Visits are irregular, and two changes between visits look like one. So a page's rate is the most
likely one under changes that come at random (a Poisson process): an interval of ``t`` days shows a
change with probability ``1 - exp(-rate * t)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.functions import urls
from trawl.operators import ordered, pages
from trawl.operators.frontier import global_row_number
from trawl.session import materialize

MICROS_PER_DAY = 86_400_000_000
# Changed intervals of one page that are summed up in one group.
GROUP_SIZE = 100_000


def visit_intervals(snapshot: DataFrame) -> DataFrame:
    """Successful visits of http(s) pages: ``url``, ``fetched_at``, ``days`` since the visit before
    (NULL for the first, and for visits at the same instant) and whether the page had ``changed``.

    Failed fetches are left out, so they neither end an interval nor count as a change. Contents are
    compared by SHA-256, so no body is moved.
    """
    visits = pages.classified_snapshot(snapshot).where(
        (F.col("status") == "Success") & urls.is_http(F.col("url"))).select(
        "url", "fetched_at", "fetch_id", F.sha2("content", 256).alias("digest"))
    paired = ordered.with_previous(visits, "url", ["fetched_at", "fetch_id"], F.struct("fetched_at", "digest"))
    days = (F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")) / MICROS_PER_DAY
    return paired.select("url", "fetched_at", F.when(days > 0, days).alias("days"),
                         F.when(days > 0, F.col("digest") != F.col("previous.digest")).alias("changed"))


def change_rates(intervals: DataFrame, tolerance: float = 1e-9, group_size: int = GROUP_SIZE) -> DataFrame:
    """Per ``url`` its ``n_visits``, ``n_changes``, ``last_visit`` and ``change_rate`` per day.

    Every page gets two more intervals of one day, one changed and one not, so that the rate of a page
    that always or never changed stays finite and above 0. The most likely rate ``r`` solves
    ``sum(t / (exp(r * t) - 1))`` over changed intervals ``= sum(t)`` over unchanged ones. Without
    changes it has a closed form. The rest are found by Newton's method for all pages at once, on the
    logarithm of the sum: that is convex and the first guess lies below the solution, so the steps
    never overshoot. A page with very many changes is summed up in several groups.
    """
    changed = F.coalesce("changed", F.lit(False))
    pages_seen = materialize(intervals.groupBy("url").agg(
        F.count("*").alias("n_visits"), F.count_if(changed).alias("n_changes"),
        F.max("fetched_at").alias("last_visit"),
        (F.coalesce(F.sum(F.when(~changed, F.col("days"))), F.lit(0.0)) + 1.0).alias("still"),
        (F.coalesce(F.sum(F.when(changed, F.col("days"))), F.lit(0.0)) + 1.0).alias("moving")))
    rates = materialize(pages_seen.where("n_changes > 0").select(
        "url", "still", (F.floor(F.col("n_changes") / group_size) + 1).alias("groups"),
        ((F.col("n_changes") + 1) / (F.col("still") + F.col("moving") / 2)).alias("rate")))
    terms = intervals.where("changed").groupBy("url", "days").agg(F.count("*").alias("times"))
    terms = materialize(terms.join(rates.select("url", "groups"), "url").select(
        "url", F.pmod(F.xxhash64("days"), F.col("groups")).alias("group"), "days", "times"))
    step = 1.0
    while step > tolerance:
        shared = rates.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
        share = F.col("days") / F.expm1(F.col("rate") * F.col("days"))
        sums = (terms.join(shared.select("url", "group", "rate"), ["url", "group"])
                .groupBy("url", "group").agg(F.sum(F.col("times") * share).alias("total"),
                                             F.sum(F.col("times") * share * (share + F.col("days"))).alias("slope"))
                .groupBy("url").agg(F.sum("total").alias("total"), F.sum("slope").alias("slope")))
        # The added changed interval of one day.
        one = 1.0 / F.expm1("rate")
        total, slope = F.col("total") + one, F.col("slope") + one * (one + 1.0)
        better = F.col("rate") + F.log(total / F.col("still")) * total / slope
        rates = materialize(rates.join(sums, "url").select(
            "url", "still", "groups", better.alias("rate"), F.abs(better / F.col("rate") - 1.0).alias("step")))
        step = rates.agg(F.max("step")).first()[0] or 0.0
    return pages_seen.join(rates.select("url", "rate"), "url", "left").select(
        "url", "n_visits", "n_changes", "last_visit",
        F.coalesce("rate", F.log1p(1.0 / F.col("still"))).alias("change_rate"))


def plan_recrawls(snapshot: DataFrame) -> DataFrame:
    """Pages in the order in which to visit them again.

    ``expected_changes`` is how many changes a page probably had between its last visit and the newest
    fetch of the archive; ``priority`` numbers the pages from the most to the fewest, ties by URL.
    """
    now = snapshot.agg(F.max(F.unix_micros("fetched_at"))).first()[0] or 0
    rates = change_rates(materialize(visit_intervals(snapshot)))
    missed = F.col("change_rate") * (F.lit(now) - F.unix_micros("last_visit")) / MICROS_PER_DAY
    expected = rates.select("url", "n_visits", "n_changes", "change_rate", missed.alias("expected_changes"))
    return global_row_number(expected, [F.desc("expected_changes"), F.asc("url")], "priority")
