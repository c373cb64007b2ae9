"""Allow or block URLs by given rules and by token combinations mined from what they decide."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# A mined combination covers at least this share of all URLs,
MIN_SUPPORT = 0.005
# and at least this share of the URLs that have it are blocked by a given rule.
MIN_CONFIDENCE = 0.9
BLOCKED = "verdict=block"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _fits(rule: Rule) -> Column:
    host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
    return host & F.col("path").startswith(rule.path)


def _tokens() -> Column:
    """Host labels and path segments; runs of digits count as one digit."""
    host = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host="), x))
    path = F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path="), x))
    both = F.transform(F.concat(host, path), lambda x: F.regexp_replace(x, "[0-9]+", "0"))
    return F.array_sort(F.array_distinct(F.filter(both, lambda x: ~x.endswith("="))))


def _merged(urls: DataFrame) -> DataFrame:
    """``urls`` with one token in place of those that always occur together where a rule decides.

    Otherwise every such token would double the number of combinations. Only tokens frequent enough
    to be mined matter, of which there are at most a URL's usual number over ``MIN_SUPPORT``.
    """
    ruled = urls.where("ruled IS NOT NULL")
    row = F.xxhash64("page_id", "host", "path").cast("decimal(38,0)")
    seen = ruled.select(row.alias("row"), F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= MIN_SUPPORT * ruled.count())
    same = seen.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("same")).where(F.size("same") > 1)
    first = {token: tokens[0] for tokens, in same.select("same").collect() for token in tokens[1:]}
    if not first:
        return urls
    names = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    return urls.withColumn("tokens", F.array_sort(F.array_distinct(F.transform(
        "tokens", lambda t: F.coalesce(F.try_element_at(names, t), t)))))


def mined_rules(urls: DataFrame) -> DataFrame:
    """Token combinations that predict a block: ``antecedent`` and the token it is indexed ``under``.

    ``urls`` has ``tokens`` and ``ruled``, the verdict of a given rule; URLs without one teach nothing. A
    combination that contains another one is dropped, since the shorter one matches wherever it does.
    """
    items = urls.where((F.size("tokens") > 0) & F.col("ruled").isNotNull()).select(F.when(
        F.col("ruled") == "block", F.array_append("tokens", F.lit(BLOCKED))
    ).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(
        F.array_sort("antecedent").alias("antecedent"))
    single = model.freqItemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), "freq")
    # The rarest token finds the fewest URLs that must then be compared in full.
    placed = (rules.withColumn("token", F.explode("antecedent")).join(single, "token")
              .groupBy("antecedent").agg(F.min_by("token", F.struct("freq", "token")).alias("under")))
    shorter = rules.select(F.col("antecedent").alias("part"), F.explode("antecedent").alias("token"))
    longer = (placed.withColumn("token", F.explode("antecedent")).join(shorter, "token")
              .where((F.size("part") < F.size("antecedent"))
                     & (F.size(F.array_except("part", "antecedent")) == 0)).select("antecedent"))
    return placed.join(longer, "antecedent", "left_anti")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the fitting ``rule`` (or null) and the ``verdict``.

    The longest fitting rule decides. Other URLs are blocked if they contain a mined combination
    of tokens (see ``mined_rules``) and allowed otherwise. A null URL and one without ``://`` have
    an empty host and path, fit no rule and are allowed. Rows that repeat a page stay repeated.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    parsed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).select(
        "page_id", F.translate(F.regexp_extract("url", ADDRESS, 1), upper, lower).alias("host"),
        F.regexp_extract("url", ADDRESS, 2).alias("path"))
    ruled = parsed.withColumn("rule", F.coalesce(
        *[F.when(_fits(r), F.lit(r.host + r.path)) for r in ordered])).withColumn("ruled", F.coalesce(
            *[F.when(_fits(r), F.lit(r.verdict)) for r in ordered])).withColumn("tokens", _tokens())
    ruled = _merged(ruled)
    index = mined_rules(ruled)
    # URLs with equal tokens are matched once.
    kinds = ruled.where("ruled IS NULL").select("tokens").distinct()
    matched = (kinds.withColumn("under", F.explode("tokens")).join(index, "under")
               .where(F.size(F.array_except("antecedent", "tokens")) == 0)
               .select("tokens").distinct().withColumn("mined", F.lit("block")))
    return ruled.join(matched, "tokens", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", "mined", F.lit("allow")).alias("verdict"))
