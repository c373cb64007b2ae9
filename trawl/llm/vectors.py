"""Blocks of vectors and queries for exact and approximate searches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one search task: vectors, and queries compared with them.
VECTORS, QUERIES = 8192, 4096

FOUND = "query_id long, vec_id long, score {}"


def usable(vectors: DataFrame, column: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and the columns ``keep``, without rows that cannot be compared.

    Vectors that are null or empty or hold null, infinite or undefined components are left out, and
    so are null ids. Of rows that repeat a ``vec_id`` the smallest vector stays.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    row = F.struct(F.col(column).cast("array<double>").alias("vector"), *keep)
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(column) > 0) & finite)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(row).alias("row")).select("vec_id", "row.*"))


def whole_numbers(column: str, scale: int) -> Column:
    """floor(``scale`` * x) of every component, as doubles."""
    # Doubles from 2^53 on have no fraction, and floor would cut them off at a long's range.
    return F.transform(F.col(column).cast("array<double>"), lambda x: F.when(
        F.abs(x * scale) < 2**53, F.floor(x * scale).cast("double")).otherwise(x * scale))


def in_blocks(vectors: DataFrame, queries: DataFrame, keys: list[str], rows: int = VECTORS,
              asks: int = QUERIES) -> tuple[DataFrame, DataFrame]:
    """Deal both sides of each key out to tasks of at most about ``rows`` and ``asks`` rows.

    Every block of a key's vectors meets every block of its queries exactly once, under the same
    ``keys``, ``rows`` and ``asks``. A key that holds most rows only gets more blocks.
    """
    def parts(df: DataFrame, most: int, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    sizes = parts(vectors, rows, "n_rows").join(parts(queries, asks, "n_asks"), keys)

    def deal(df: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.col(f"n_{own}")).cast("int")
        return df.join(F.broadcast(sizes), keys).withColumn(own, place).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1))).drop("n_rows", "n_asks")

    asked = deal(queries, "asks", "rows")
    # New column identities, since both sides often come from the same table.
    return deal(vectors, "rows", "asks"), asked.select([F.col(c).alias(c) for c in asked.columns])


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def is_query(every: int) -> Column:
    """Rows taken as queries: ids divisible by ``every``."""
    return F.col("vec_id") % every == 0


def hits(query_id: int, ids: list[int], scores: list) -> pd.DataFrame:
    return pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores})


# Whole numbers up to here are exact in double precision.
EXACT = 2.0**53


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, which hold whole numbers.

    Exact for components of any size: where doubles could round, Python's integers are used. Results
    beyond the range of a long become its nearest end.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        out = a @ b.T
        sure = np.abs(a).max(axis=1, initial=0)[:, None] * np.abs(b).sum(axis=1) < EXACT
    whole = np.where(sure, out, 0).astype(np.int64)
    for i in np.flatnonzero(~sure.all(axis=1)):
        own = [int(x) for x in a[i]]
        for j in np.flatnonzero(~sure[i]):
            whole[i, j] = min(max(sum(x * int(y) for x, y in zip(own, b[j])), -2**63), 2**63 - 1)
    return whole
