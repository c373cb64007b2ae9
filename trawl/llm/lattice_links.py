"""Near-duplicate vectors by hashing random projections to points of the E8 lattice."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trawl.llm import vectors as V
from trawl.llm.common import components, stored
from trawl.llm.groups import close_members, dealt, merge
from trawl.llm.shingles import mix

# Tables, lattice points joined to one cell in each, and cells that a vector enters per table.
TABLES, POINTS, PROBES = 8, 2, 4
# Projected distance of two vectors that are just close enough, per dimension, in lattice units.
SPREAD = 0.175
# Bits of the sign sketch that candidates are compared by.
BITS = 128
# Vectors whose cells are computed together, and vectors that one task compares exactly.
CHUNK, COMPARED = 512, 8192

# Factors that number cells by their coordinates. Multiples of one another would give far cells the same number.
ODD = mix(np.arange(1, 8 * POINTS + 1, dtype=np.uint64)) | np.uint64(1)


def shortest_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours, doubled to whole numbers."""
    halves = [s for s in itertools.product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    pairs = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((2, -2), repeat=2):
            step = [0] * 8
            step[i], step[j] = a, b
            pairs.append(step)
    return np.array(pairs + halves, dtype=np.int64)


STEPS = shortest_steps()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    away = x[odd] - near[odd]
    worst = np.abs(away).argmax(axis=1)
    near[odd, worst] += np.where(away[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def decode(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: an even point, or one moved by a half everywhere."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - whole)**2).sum(axis=1) <= ((x - half)**2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _cells(unit: np.ndarray, cosine: float) -> np.ndarray:
    """The nearest cells of each unit vector in every table, its own first."""
    draw = np.random.default_rng(unit.shape[1])
    scale = SPREAD / math.sqrt(2 - 2 * cosine)
    flat = (unit @ draw.normal(0, scale, (unit.shape[1], TABLES * POINTS * 8))).reshape(-1, 8)
    points = decode(flat)
    # The neighbours nearest to a vector lie in the direction of what the lattice point misses.
    toward = ((flat - points) @ STEPS.T).reshape(-1, POINTS * len(STEPS))
    moves = np.argpartition(-toward, PROBES - 1, axis=1)[:, :PROBES - 1]
    steps = np.concatenate([STEPS.astype(np.uint64) @ ODD[8 * k:8 * k + 8] for k in range(POINTS)])
    home = (2 * points).astype(np.int64).astype(np.uint64).reshape(-1, 8 * POINTS) @ ODD
    cells = np.column_stack([home, home[:, None] + steps[moves]]).reshape(len(unit), TABLES, PROBES)
    table = np.arange(TABLES, dtype=np.uint64) + np.uint64(TABLES * unit.shape[1])
    return mix(mix(cells) + table[:, None]).reshape(len(unit), -1).view(np.int64)


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to norm 1 without overflow."""
    rows = np.stack(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _encode(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for width, same in batch.groupby(batch["vector"].map(len)):
            signs = np.random.default_rng(width + 1).normal(size=(width, BITS))
            for start in range(0, len(same), CHUNK):
                part = same.iloc[start:start + CHUNK]
                unit = _unit(part["vector"])
                yield pd.DataFrame({
                    "id": part["vec_id"], "cells": list(_cells(unit, cosine)),
                    # Adding 0 turns -0.0 into 0.0, which is equal.
                    "content": [xxh3_128_digest((v + 0.0).tobytes()) for v in part["vector"]],
                    "sketch": [row.tobytes() for row in np.packbits(unit @ signs > 0, axis=1)]})


def _bits_apart(cosine: float) -> int:
    """Differing sketch bits that close enough vectors exceed only with a chance of about 1 in 10^5."""
    share = math.acos(cosine) / math.pi
    return math.ceil(BITS * share + 5 * math.sqrt(BITS * share * (1 - share)))


def _count_links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of each vector within one task: ``a``, one vector ``b`` it is connected with, and ``n``."""
    out = []
    for _, same in rows.groupby(rows["vector"].map(len)):
        unit, ids, sizes = _unit(same["vector"]), same["id"].to_numpy(), same["n"].to_numpy()
        keys, own = same["key"].to_numpy(), same["own"].to_numpy()
        across = same["one"].iloc[0] != same["two"].iloc[0]
        to, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), CHUNK):
            part = slice(start, start + CHUNK)
            near = (unit[part] @ unit.T >= cosine) & (keys[part, None] == keys) & (ids[part, None] != ids)
            if across:
                near &= own[part, None] != own
            counts[part] = near @ sizes
            a, b = np.nonzero(near)
            to = merge(to, a + start, b)
        out.append(pd.DataFrame({"a": ids, "b": ids[to], "n": counts}))
    return pd.concat(out)


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``: one row per row of ``vectors``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable over links) and ``kept`` (true for that vector).

    Equal vectors form a class first. Each table projects a vector to a few dimensions, finds its
    nearest lattice points and enters their cell and the next nearest ones. Vectors that share a cell
    and have similar signs in other projections become candidates; their links are confirmed and
    counted with double-precision cosines, block by block, and no list of all pairs is made. Two
    vectors at exactly the limit miss each other in all tables with a chance below 0.001, at a cosine
    of 0.98 below 0.00001. Work on a group of different, but alike vectors grows with its square.

    Null, empty and zero vectors and those with null or non-finite components are linked with
    nothing. Rows that repeat a ``vec_id`` count as one vector, the smallest; a null ``vec_id`` stays
    alone with a null component. Vectors are linked only with those of their own length.
    """
    usable = V.usable(vectors).where(F.exists("vector", lambda x: x != 0))
    codes = stored(usable.mapInPandas(lambda batches: _encode(batches, cosine),
                                      "id long, cells array<long>, content binary, sketch binary"), "lattice_cells")
    classes = codes.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    firsts = codes.join(classes, ["content", "id"])
    limit = _bits_apart(cosine)
    candidates = stored(components(close_members(
        firsts.select("id", F.explode("cells").alias("key")), codes.select("id", "sketch"),
        lambda x, y: np.bitwise_count((x ^ y).view(np.uint64)).sum(axis=-1) <= limit)), "candidates")

    placed = stored(dealt(candidates.select(F.col("component").alias("key"), F.col("node").alias("id"),
                                            F.lit(1).alias("size")), COMPARED), "compared")
    wanted = candidates.select(F.col("node").alias("vec_id"))
    compared = V.usable(vectors.join(wanted, "vec_id", "left_semi")).withColumnRenamed("vec_id", "id")
    found = stored(placed.join(compared, "id").join(classes.select("id", "n"), "id").groupBy("task").applyInPandas(
        lambda rows: _count_links(rows, cosine), "a long, b long, n long"), "vector_links")

    groups = components(found.select("a", "b")).withColumnRenamed("node", "first")
    linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    repeated = classes.where("n > 1").select("content", F.col("id").alias("first"), "n")
    known = codes.select("id", "content").join(repeated, "content", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("first", "id").alias("first"), F.coalesce("n", F.lit(1)).alias("n"))
    known = known.join(linked, "first", "left").join(groups, "first", "left").select(
        "vec_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
