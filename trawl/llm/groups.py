"""Find rows that belong together among those that share a key, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members that one task compares by their sketches.
MEMBERS = 16_384
# Members of a key up to which all its pairs are compared at once.
FEW = 256


def dealt(members: DataFrame, most: int) -> DataFrame:
    """Deal groups of rows (``key``, ``id``, ``size``) out to tasks of about ``most`` in size.

    Small groups share a task. A larger one is cut into blocks, and every pair of its blocks meets in
    one task. Adds ``task``, the row's block ``own`` and the pair ``one`` and ``two``. Groups of a
    single row are left out.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    packs = -(-(sizes.agg(F.sum("total")).first()[0] or 1) // most)
    blocks = F.when(F.col("total") <= most, 1).otherwise(F.ceil(2 * F.col("total") / most)).cast("int")
    placed = members.join(sizes.select("key", blocks.alias("blocks")), "key").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    one, two = F.least("own", "other"), F.greatest("own", "other")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("key"), F.lit(packs))).otherwise(
        F.xxhash64("key", one, two))
    return placed.select(*members.columns, task.alias("task"), "own", one.alias("one"), two.alias("two"))


def merge(to: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of linked rows: every row points at the lowest row it is connected with."""
    while True:
        low, high = np.minimum(to[a], to[b]), np.maximum(to[a], to[b])
        apart = low != high
        if not apart.any():
            return to
        a, b = a[apart], b[apart]
        to = to.copy()
        np.minimum.at(to, high[apart], low[apart])
        while (to[to] != to).any():
            to = to[to]


def _few(keys: np.ndarray, sketches: np.ndarray, close: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs of rows with equal keys, which lie next to each other in short runs."""
    at, first, second = np.arange(len(keys)), [], []
    for step in range(1, FEW):
        at = at[at + step < len(keys)]
        at = at[keys[at + step] == keys[at]]
        near = close(sketches[at], sketches[at + step])
        first.append(at[near])
        second.append(at[near] + step)
    return np.concatenate(first), np.concatenate(second)


def _many(sketches: np.ndarray, close: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the rows which close pairs connect.

    Walks from row to row; each is compared with all that are not reached yet.
    """
    rest, reached, first, second = np.arange(len(sketches)), [], [], []
    while len(rest):
        if reached:
            at = reached.pop()
        else:
            at, rest = rest[0], rest[1:]
        near = close(sketches[at], sketches[rest])
        if near.any():
            reached += rest[near].tolist()
            first += [at] * int(near.sum())
            second += rest[near].tolist()
            rest = rest[~near]
    return np.array(first, np.int64), np.array(second, np.int64)


def _linked(rows: pd.DataFrame, close: Callable) -> pd.DataFrame:
    rows = rows.sort_values("key", kind="stable")
    keys = rows["key"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    ids, code = np.unique(rows["id"], return_inverse=True)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    runs = np.diff(np.r_[starts, len(keys)])
    short = np.flatnonzero(np.repeat(runs <= FEW, runs))
    a, b = _few(keys[short], sketches[short], close)
    to = merge(np.arange(len(ids)), code[short[a]], code[short[b]])
    for start, run in zip(starts[runs > FEW], runs[runs > FEW]):
        a, b = _many(sketches[start:start + run], close)
        to = merge(to, code[start + a], code[start + b])
    moved = to != np.arange(len(ids))
    return pd.DataFrame({"a": ids[moved], "b": ids[to[moved]]})


def close_members(members: DataFrame, sketches: DataFrame, close: Callable) -> DataFrame:
    """Links ``(a, b)`` that connect the rows (``key``, ``id``) with equal keys and close sketches.

    ``sketches`` has an ``id`` and a ``sketch``, bytes of one length; ``close(x, y)`` compares arrays of
    them. Sketches travel only with rows whose key is shared. Each task returns at most one link per
    row, so a large group of alike rows does not become all of its pairs.
    """
    placed = dealt(members.withColumn("size", F.lit(1)), MEMBERS).select("task", "key", "id")
    return placed.join(sketches, "id").groupBy("task").applyInPandas(
        lambda rows: _linked(rows, close), "a long, b long")
