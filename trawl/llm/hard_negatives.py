"""Hard negatives from zone-mapped blocks of vectors in Hilbert-curve order.

Vectors that lie near each other are stored in the same block, and each block carries the lowest and
highest value of every component. These bound all inner products between an anchor and a block, so
blocks that cannot hold what an anchor looks for are never read for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl.llm import hilbert
from trawl.llm import vectors as V
from trawl.llm.common import stored

# Vectors of a block, and anchors compared with one block in one task.
BLOCK, ANCHORS = 1024, 4096
# Anchors whose scores are held at once.
CHUNK = 256
# Relative slack for rounding in the bounds.
SLACK = 1e-12

BLOCKS = ("block long, width int, ids array<long>, labels array<long>, vectors binary, "
          "low array<double>, high array<double>, kinds array<long>")


def _places(vectors: pd.Series) -> pd.Series:
    """Positions on the Hilbert curve of vectors of any lengths."""
    out = pd.Series([b""] * len(vectors), index=vectors.index, dtype=object)
    for _, same in vectors.groupby(vectors.map(len)):
        out.loc[same.index] = hilbert.positions(hilbert.cells(np.stack(same)))
    return out


def _pack(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Blocks of up to ``size`` neighbouring vectors of one length, from rows in curve order."""
    made = TaskContext.get().partitionId() << 32
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True)
        ends = np.flatnonzero(np.diff(held["width"])) + 1
        cuts = [0]
        for end in [*ends.tolist(), len(held)]:
            while end - cuts[-1] >= size:
                cuts.append(cuts[-1] + size)
            if end < len(held) and end > cuts[-1]:
                cuts.append(end)
        for start, end in zip(cuts, cuts[1:]):
            yield _block(made, held.iloc[start:end])
            made += 1
        held = held.iloc[cuts[-1]:]
    if len(held):
        yield _block(made, held)


def _block(number: int, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["vector"])
    return pd.DataFrame({
        "block": [number], "width": [vectors.shape[1]], "ids": [rows["vec_id"].to_numpy()],
        "labels": [rows["label"].to_numpy()], "vectors": [vectors.tobytes()],
        "low": [vectors.min(axis=0)], "high": [vectors.max(axis=0)], "kinds": [rows["label"].unique()]})


def write_blocks(vectors: DataFrame, scale: int, size: int = BLOCK) -> DataFrame:
    """Store labelled vectors as blocks in curve order; components become floor(``scale`` * x).

    The id is part of the order, so equal vectors, however many, are dealt out to several tasks.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"),
                          V.whole_numbers("embedding", scale).alias("embedding"))
    rows = V.usable(rows.where("label IS NOT NULL"), keep=("label",)).withColumn("width", F.size("vector"))
    placed = rows.withColumn("place", F.pandas_udf(_places, "binary")("vector"))
    order = ["width", "place", "vec_id"]
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place").mapInPandas(
        lambda batches: _pack(batches, size), BLOCKS), "vector_blocks")


def _opened(block: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block."""
    return (np.asarray(block["ids"]), np.asarray(block["labels"]),
            np.frombuffer(block["vectors"]).reshape(-1, block["width"]))


def _top(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of each row's ``k`` highest allowed scores, ties to the first columns."""
    k = min(k, scores.shape[1])
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    more, equal = scores > least, scores == least
    room = k - more.sum(axis=1, keepdims=True)
    return np.nonzero(allowed & (more | (equal & (np.cumsum(equal, axis=1) <= room))))


def _anchors(blocks: DataFrame, every: int, k: int) -> DataFrame:
    """Rows with ids divisible by ``every``, and a score that ``k`` rows of their label reach.

    That score comes from the anchor's own block; ``at_least`` is null if it holds too few such rows.
    """
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                ids, labels, vectors = _opened(block)
                own = np.flatnonzero(ids % every == 0)
                for part in (own[at:at + CHUNK] for at in range(0, len(own), CHUNK)):
                    scores = V.products(vectors[part], vectors)
                    same = (labels[part, None] == labels) & (ids[part, None] != ids)
                    row, column = _top(scores, same, k)
                    least = pd.Series(scores[row, column]).groupby(row).min().reindex(range(len(part)))
                    enough = np.bincount(row, minlength=len(part)) == k
                    yield pd.DataFrame({
                        "vec_id": ids[part], "label": labels[part], "width": vectors.shape[1],
                        "vector": list(vectors[part]), "at_least": least.where(enough).astype(float).to_numpy()})

    return blocks.select("width", "ids", "labels", "vectors").mapInPandas(
        pick, "vec_id long, label long, width int, vector array<double>, at_least double")


def reach(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of each anchor with anything inside each box, by interval arithmetic."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    with np.errstate(over="ignore", invalid="ignore"):
        slack = SLACK * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
        least = up @ low.T + down @ high.T - slack
        most = up @ high.T + down @ low.T + slack
    return np.nan_to_num(least, nan=-np.inf), np.nan_to_num(most, nan=np.inf)


def _needed(blocks: DataFrame, anchors: DataFrame, same_label: bool) -> DataFrame:
    """Which blocks each anchor must read: ``block`` and ``vec_id``.

    A block is needed if it has rows of the anchor's label (or of another one) and its bounds meet
    the anchor's range from ``at_least`` to ``at_most``. Only the zone maps are read here.
    """
    def choose(zones: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if zones.empty or asks.empty:
            return pd.DataFrame({"block": [], "vec_id": []}, dtype="int64")
        least, most = reach(np.stack(asks["vector"]), np.stack(zones["low"]), np.stack(zones["high"]))
        wanted, code = np.unique(asks["label"], return_inverse=True)
        holds = np.stack([np.isin(wanted, kinds) for kinds in zones["kinds"]])[:, code].T
        fits = holds if same_label else zones["kinds"].map(len).to_numpy() > holds
        fits = fits & (most >= asks["at_least"].fillna(-np.inf).to_numpy()[:, None])
        fits &= least <= asks["at_most"].fillna(np.inf).to_numpy()[:, None]
        ask, zone = np.nonzero(fits)
        return pd.DataFrame({"block": zones["vec_id"].to_numpy()[zone], "vec_id": asks["vec_id"].to_numpy()[ask]})

    zones = blocks.select(F.col("block").alias("vec_id"), "width", "low", "high", "kinds")
    data, asked = V.in_blocks(zones, anchors, ["width"], rows=1024, asks=1024)
    keys = ["width", "rows", "asks"]
    return data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(choose, "block long, vec_id long")


def _read(blocks: DataFrame, anchors: DataFrame, needed: DataFrame, search, schema: str) -> DataFrame:
    """``search(anchors, block)`` for every needed block, in tasks of one block and bounded anchors."""
    parts = max(-(-anchors.count() // ANCHORS), 1)
    asked = needed.join(anchors, "vec_id").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    used = needed.select("block", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).distinct()
    data = blocks.select("block", "width", "ids", "labels", "vectors").join(used, "block")

    def run(asks: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [search(asks.iloc[at:at + CHUNK], *_opened(block.iloc[0])) for at in range(0, len(asks), CHUNK)]
        return pd.concat(found)

    return asked.groupBy("block", "part").cogroup(data.groupBy("block", "part")).applyInPandas(run, schema)


def _positives(asks: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    scores = V.products(np.stack(asks["vector"]), vectors)
    own = asks["vec_id"].to_numpy()
    row, column = _top(scores, (asks["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids), k)
    return pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": scores[row, column]})


def _negatives(asks: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    scores = V.products(np.stack(asks["vector"]), vectors)
    other = asks["label"].to_numpy()[:, None] != labels
    own, out = asks["vec_id"].to_numpy(), []
    for place in range(asks["windows"].map(len).max()):
        having = np.flatnonzero(asks["windows"].map(len) > place)
        window = [asks["windows"].iloc[i][place] for i in having]
        positive, high, low = (np.array([w[name] for w in window]) for name in ("positive_id", "high", "low"))
        part = scores[having]
        row, column = _top(part, other[having] & (part >= low[:, None]) & (part <= high[:, None]), k)
        out.append(pd.DataFrame({
            "anchor_id": own[having][row], "positive_id": positive[row], "negative_id": ids[column],
            "positive_score": high[row], "negative_score": part[row, column]}))
    return pd.concat(out)


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
         percent: int = 80, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score nearly as high.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. Scores are inner products of
    whole numbers, floor(``scale`` * x), and ties go to the smaller ``vec_id``. An anchor's positives
    are its best rows of the same label. A positive's negatives are the best rows of another label
    that score from ``percent`` percent of the positive's score up to that score itself; below a
    score of 0 no number does. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``, with fewer rows where fewer fit.

    Rows without a label or id, and those whose vector is null, empty or holds null or non-finite
    components, take no part. Of rows that repeat a ``vec_id`` the smallest vector stays. Vectors
    meet only those of their own length. Scores beyond the range of a long count as its nearest end.
    """
    blocks = write_blocks(vectors, scale, block)
    anchors = stored(_anchors(blocks, every, positives).withColumn("at_most", F.lit(None).cast("double")), "anchors")
    found = _read(blocks, anchors, stored(_needed(blocks, anchors, True), "blocks_of_positives"),
                  lambda *task: _positives(*task, positives), V.FOUND.format("long"))
    chosen = V.best(found, positives)
    low = F.ceil(F.col("score").cast("decimal(20,0)") * percent / 100).cast("long")
    windows = chosen.withColumn("low", low).where("low <= score").groupBy(F.col("query_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("high"), "low")).alias("windows"),
        F.min("low").cast("double").alias("at_least"), F.max("score").cast("double").alias("at_most"))
    asks = stored(anchors.drop("at_least", "at_most").join(windows, "vec_id"), "windows")
    close = _read(blocks, asks, stored(_needed(blocks, asks, False), "blocks_of_negatives"),
                  lambda *task: _negatives(*task, negatives),
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
