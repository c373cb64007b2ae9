"""Helpers shared by the operators of this package."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.session import work_path

# Values of a label for which a sample is drawn at most.
GROUPS = 200


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps reuse the files instead of computing ``df`` again, also after a lost executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: ``(node, component)``, the smallest node.

    Each round points every node at its smallest neighbour, follows that pointer once more and
    replaces both ends of each link by where they point. Links inside a component vanish, so a
    star is done after one round and a chain shrinks by a constant factor. No node's links are
    gathered in one place: rounds use minimums and joins only.
    """
    rounds = []
    links = stored(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hook = near.select("node", F.least("node", "low").alias("to"))
        jump = hook.select(F.col("node").alias("to"), F.col("to").alias("further"))
        hook = stored(hook.join(jump, "to").select("node", F.col("further").alias("to")), "hooks")
        rounds.append(hook)
        ends = (links.join(hook.toDF("a", "to_a"), "a").join(hook.toDF("b", "to_b"), "b")
                .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
        links = stored(ends.where("a <> b").distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = rounds[0].toDF("node", "component")
    for hook in rounds[1:]:
        step = hook.toDF("component", "next")
        out = out.join(step, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"))
    return out


def fold(column: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, by the CRC-32 of its number as text."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds))


def _place(key: str) -> Column:
    """A number from 0 to 1 by which a row gets into a sample."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003)) / 1_000_003


def sample_of_each(df: DataFrame, by: str, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows for each value of ``by``, however many values there are; nulls are left out."""
    counts = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count("*").alias("__count"))
    # Sent to all tasks, so that rows are left out before any of them move.
    return df.join(F.broadcast(counts), by).where(_place(key) < rows / F.col("__count")).select(*df.columns)


def sampled(df: DataFrame, by: str, rows: int, key: str = "doc_id") -> pd.DataFrame:
    """About ``rows`` rows for each value of ``by``, brought to the Spark driver to fit a model.

    A hash of ``key`` decides who is in, so reruns take the same rows. Null values of ``by`` are
    left out. Of more than ``GROUPS`` values only the most frequent are taken; the size of the
    sample is bounded by ``GROUPS`` times ``rows`` texts.
    """
    counts = df.where(F.col(by).isNotNull()).groupBy(by).count().orderBy(F.desc("count"), by).limit(GROUPS)
    shares = [F.when(F.col(by) == value, F.lit(rows / count)) for value, count in counts.collect()]
    taken = _place(key) < F.coalesce(*shares) if shares else F.lit(False)
    return df.where(taken).orderBy(by, key).toPandas()
