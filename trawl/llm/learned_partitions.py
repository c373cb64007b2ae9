"""Approximate nearest neighbours by learned partitions of a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm import vectors as V
from trawl.llm.common import sampled

# Vectors that the partitions are learned from, and their neighbours in the graph.
SAMPLE, NEIGHBOURS = 6000, 10
# Times the sample is halved: 2^SPLITS partitions.
SPLITS = 4
HIDDEN, STEPS, RATE = 128, 300, 0.01
# Share of the sample's graph neighbours that the chosen number of partitions must hold.
WANTED = 0.97


def neighbour_graph(unit: np.ndarray) -> np.ndarray:
    """Rows of the ``NEIGHBOURS`` nearest other vectors by cosine."""
    out = []
    for start in range(0, len(unit), 512):
        near = unit[start:start + 512] @ unit.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        out.append(np.argpartition(-near, min(NEIGHBOURS, len(unit) - 1) - 1, axis=1)[:, :NEIGHBOURS])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, splits: int) -> np.ndarray:
    """Halve the graph ``splits`` times; both halves have the same size and few edges between them.

    Repeated averaging over neighbours brings out the slowest-changing direction of the graph; its
    median is the cut.
    """
    part = np.zeros(len(graph), dtype=np.int64)
    draw = np.random.default_rng(11)
    sources, targets = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(splits):
        inside = part[sources] == part[targets]
        a, b = sources[inside], targets[inside]
        degree = np.bincount(a, minlength=len(part)) + np.bincount(b, minlength=len(part)) + 1.0
        sizes = np.bincount(part)
        value = draw.normal(size=len(part))
        for _ in range(150):
            value = (value + np.bincount(a, value[b], len(part)) + np.bincount(b, value[a], len(part))) / degree
            value -= (np.bincount(part, value) / np.maximum(sizes, 1))[part]
            value /= np.sqrt(np.bincount(part, value**2) / np.maximum(sizes, 1) + 1e-30)[part]
        order = np.lexsort((value, part))
        place = np.empty(len(part), dtype=np.int64)
        place[order] = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (place >= (sizes // 2)[part])
    return part


class Router:
    """A classifier with one hidden layer that sends unit vectors to partitions."""

    def __init__(self, width: int, parts: int, seed: int = 13):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, np.sqrt(2), (width, HIDDEN)), np.zeros(HIDDEN),
                        draw.normal(0, 0.1, (HIDDEN, parts)), np.zeros(parts)]
        self.probes = parts

    def chances(self, unit: np.ndarray) -> np.ndarray:
        """Logits of the partitions."""
        w, b, v, c = self.weights
        return np.maximum(unit @ w + b, 0) @ v + c

    def fit(self, unit: np.ndarray, part: np.ndarray) -> None:
        """Minimise the cross-entropy with Adam on mini-batches."""
        draw = np.random.default_rng(17)
        first, second = ([np.zeros_like(x) for x in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            rows = draw.integers(len(unit), size=min(len(unit), 1024))
            x, w, b, v, c = unit[rows], *self.weights
            hidden = np.maximum(x @ w + b, 0)
            logit = hidden @ v + c
            slope = np.exp(logit - logit.max(axis=1, keepdims=True))
            slope /= slope.sum(axis=1, keepdims=True)
            slope[np.arange(len(rows)), part[rows]] -= 1
            slope /= len(rows)
            back = (slope @ v.T) * (hidden > 0)
            for k, g in enumerate((x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                self.weights[k] -= RATE * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def choose_probes(self, unit: np.ndarray, graph: np.ndarray) -> None:
        """The fewest partitions per query that hold the wanted share of its graph neighbours."""
        order = np.argsort(-self.chances(unit), axis=1)
        rank = np.argsort(order, axis=1)
        places = rank[np.repeat(np.arange(len(unit)), graph.shape[1]), order[graph.ravel(), 0]]
        shares = np.cumsum(np.bincount(places, minlength=order.shape[1])) / len(places)
        self.probes = int(np.argmax(shares >= WANTED)) + 1


def train(usable: DataFrame, sample: int = SAMPLE) -> dict[int, Router]:
    """One router per vector length, from about ``sample`` vectors of each; none for tiny tables."""
    rows = sampled(usable.select("vec_id", "vector", F.size("vector").alias("width")), "width", sample, "vec_id")
    routers = {}
    for width, group in rows.groupby("width"):
        unit = np.stack(group["vector"])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        if len(unit) > 2**SPLITS * NEIGHBOURS:
            graph = neighbour_graph(unit)
            router = Router(int(width), 2**SPLITS)
            router.fit(unit, balanced_parts(graph, SPLITS))
            router.choose_probes(unit, graph)
            routers[int(width)] = router
    return routers


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines summed row by row, so equal vectors get equal scores wherever they lie."""
    return (vectors * query).sum(axis=1) / (
        np.sqrt((vectors**2).sum(axis=1)) * np.sqrt((query**2).sum()))


def _rerank(data: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one block for each query of another."""
    none = pd.DataFrame({"query_id": np.zeros(0, "int64"), "vec_id": np.zeros(0, "int64"), "score": np.zeros(0)})
    if data.empty or asked.empty:
        return none
    vectors, ids = np.stack(data["vector"]), data["vec_id"].to_numpy()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = [none]
    for start in range(0, len(asked), 256):
        part = asked.iloc[start:start + 256]
        queries = np.stack(part["vector"])
        near = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ unit.T
        near[part["vec_id"].to_numpy()[:, None] == ids] = -2
        least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for query_id, query, row, low in zip(part["vec_id"], queries, near, least):
            close = np.flatnonzero((row >= low - 1e-9) & (row > -2))
            scores = _cosines(vectors[close], query)
            top = np.lexsort((ids[close], -scores))[:k]
            out.append(V.hits(query_id, ids[close][top], scores[top]))
    return pd.concat(out)


def nearest(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest found.

    Queries are the rows whose ``vec_id`` is divisible by ``every``. A balanced partitioning of a
    sample's neighbour graph is learned by a small classifier. It puts every vector into its most
    probable partition and sends every query to as many partitions as hold nearly all neighbours;
    all their vectors are compared exactly. A partition with very many vectors is searched in
    blocks. Tables too small to learn from form one partition, and a query that finds fewer than
    ``k`` there has no other candidates. Zero vectors take no part; see also ``vectors.usable``.
    """
    usable = V.usable(vectors).where(F.exists("vector", lambda x: x != 0))
    routers = usable.sparkSession.sparkContext.broadcast(train(usable))

    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for vector in batch:
                router = routers.value.get(len(vector))
                order = [0] if router is None else np.argsort(
                    -router.chances(vector / np.linalg.norm(vector)))[:router.probes]
                out.append([len(vector) * 2**SPLITS + int(p) for p in order])
            yield pd.Series(out)

    routed = usable.withColumn("parts", F.pandas_udf(route, "array<long>").asNondeterministic()("vector"))
    data, asked = V.in_blocks(
        routed.select("vec_id", "vector", F.col("parts")[0].alias("part")),
        routed.where(V.is_query(every)).select("vec_id", "vector", F.explode("parts").alias("part")), ["part"])
    keys = ["part", "rows", "asks"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        lambda a, b: _rerank(a, b, k), V.FOUND.format("double"))
    return V.best(found, k)
