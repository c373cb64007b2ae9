"""Exact top-k search by inner product with M-trees."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm import vectors as V

# Entries of a page.
PAGE = 512
# Relative slack for rounding in distances, so no equal score is cut off.
SLACK = 1e-9


class Node(NamedTuple):
    """A page: entries around a centre, each with its distance to it.

    An inner page's entries are the centres of its ``children``, with covering radii; a leaf has
    none and its entries are vectors.
    """

    entries: np.ndarray
    to_centre: np.ndarray
    radii: np.ndarray | None
    children: list[Node] | None


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=1))


def build(points: np.ndarray, members: np.ndarray, centre: np.ndarray) -> Node:
    """Bulk-load the subtree of some rows of ``points``."""
    away = _distances(points[members], centre)
    if len(members) <= PAGE:
        return Node(members, away, None, None)
    # Centres spread over the distances from the parent; equal points are dealt out evenly.
    order = members[np.argsort(away, kind="stable")]
    count = min(PAGE, -(-len(members) // (PAGE // 2)))
    centres = order[np.linspace(0, len(order) - 1, count).astype(int)]
    own = points[order]
    squares = (own**2).sum(axis=1)[:, None] - 2 * own @ points[centres].T + (points[centres]**2).sum(axis=1)
    group = squares.argmin(axis=1)
    if np.bincount(group).max() > 0.9 * len(order):
        group = np.arange(len(order)) * count // len(order)
    used = np.unique(group)
    parts = [order[group == g] for g in used]
    children = [build(points, part, points[centres[g]]) for g, part in zip(used, parts)]
    radii = np.array([_distances(points[part], points[centres[g]]).max() for g, part in zip(used, parts)])
    return Node(centres[used], _distances(points[centres[used]], centre), radii, children)


def search(root: Node, points: np.ndarray, whole: np.ndarray, ids: np.ndarray, query: np.ndarray,
           own_id: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, vec_id) of one query, ties to the smaller id.

    Pages are visited nearest first. An entry whose stored distance to its centre already proves
    it too far (triangle inequality) is skipped before its own distance is computed.
    """
    target = np.append(query, 0.0)
    # For all points, distance^2 = reach - 2 * inner product.
    reach = float(query @ query + points[0] @ points[0])
    top: list[tuple[int, int]] = []  # heap of (score, -id), the worst first
    limit = np.inf
    queue = [(0.0, 0, _distances(np.zeros((1, len(target))), target)[0], root)]
    made = 0
    while queue:
        low, _, to_centre, node = heapq.heappop(queue)
        if low > limit:
            break
        bound = np.abs(node.to_centre - to_centre)
        near = np.flatnonzero((bound if node.radii is None else bound - node.radii) <= limit)
        if node.children is None:
            rows = node.entries[near]
            scores = whole[rows] @ query
            if len(top) == k:
                good = scores >= top[0][0]
                rows, scores = rows[good], scores[good]
            for score, vec_id in zip(scores.tolist(), ids[rows].tolist()):
                if vec_id != own_id:
                    (heapq.heappush if len(top) < k else heapq.heappushpop)(top, (int(score), -vec_id))
            if len(top) == k:
                limit = np.sqrt(max(reach - 2 * top[0][0], 0)) * (1 + SLACK) + SLACK * np.sqrt(reach)
        elif len(near):
            away = _distances(points[node.entries[near]], target)
            lows = np.maximum(away - node.radii[near], low)
            for j, distance, least in zip(near.tolist(), away.tolist(), lows.tolist()):
                if least <= limit:
                    made += 1
                    heapq.heappush(queue, (least, made, distance, node.children[j]))
    return sorted(((s, -i) for s, i in top), key=lambda x: (-x[0], x[1]))


def _search_block(data: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    if data.empty or asked.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    # Doubles are exact only for components up to some size; rows with larger ones stay out of the tree.
    most = np.sqrt(2.0**52 / len(data["vector"].iloc[0]))
    large, asks_large = (df["vector"].map(lambda v: np.abs(v).max() >= most) for df in (data, asked))
    apart = [_compare(data[large], asked[~asks_large], k), _compare(data, asked[asks_large], k)]
    return pd.concat([*apart, _search_tree(data[~large], asked[~asks_large], k)])


def _compare(data: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query by comparing all of them in exact arithmetic."""
    out = []
    if len(data) and len(asked):
        vectors, ids = np.stack(data["vector"]), data["vec_id"].to_numpy()
        for query_id, query in zip(asked["vec_id"], asked["vector"]):
            scores = V.products(query[None], vectors)[0]
            # ~x orders like -x and has no overflow.
            order = [i for i in np.lexsort((ids, ~scores))[:k + 1] if ids[i] != query_id][:k]
            out += [(query_id, ids[i], scores[i]) for i in order]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")


def _search_tree(data: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query, found through an M-tree of the rows."""
    if data.empty or asked.empty:
        return pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="int64")
    whole = np.stack(data["vector"])
    # One more component gives all points the same length; the nearest point then has the highest
    # inner product.
    squares = (whole**2).sum(axis=1)
    points = np.column_stack([whole, np.sqrt(squares.max() - squares)])
    root = build(points, np.arange(len(points)), np.zeros(points.shape[1]))
    ids = data["vec_id"].to_numpy()
    out = []
    for query_id, query in zip(asked["vec_id"], asked["vector"]):
        out += [(query_id, i, s) for s, i in search(root, points, whole, ids, query, query_id, k)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")


def exact_top_k(vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest inner products.

    Components are turned into whole numbers, the floor of ``scale`` times the value, so scores
    are exact. Queries are the rows whose ``vec_id`` is divisible by ``every``; each is compared
    with all rows but its own. Every task builds the tree of one block of vectors and asks it one
    block of queries. Scores beyond the range of a long count as its nearest end. For unusable and repeated rows see ``vectors.usable``; vectors meet only
    those of their own length.
    """
    scaled = vectors.select("vec_id", V.whole_numbers("embedding", scale).alias("embedding"))
    whole = V.usable(scaled).withColumn("width", F.size("vector"))
    data, asked = V.in_blocks(whole, whole.where(V.is_query(every)), ["width"])
    keys = ["width", "rows", "asks"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        lambda a, b: _search_block(a, b, k), V.FOUND.format("long"))
    return V.best(found, k)
