"""Groups of near-duplicate documents by SuperMinHash, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trawl.llm.common import components, stored
from trawl.llm.groups import close_members, dealt
from trawl.llm.shingles import mix, shingle_set, super_minhash
from trawl.session import in_small_batches

# Two sets that are just similar enough share no band with a probability below this.
MISSED = 0.0001
# Values per signature, unless even bands of one value need more.
SIGNATURE = 120
# Shingles that one verification task holds, unless a single text has more.
TASK_SHINGLES = 1_000_000
# Shingles signed together; bounds the memory of their permutations.
CHUNK = 100_000


def banding(percent: int) -> tuple[int, int]:
    """Bands, and rows in each, with which pairs of ``percent`` similarity are compared.

    Such a pair shares no band with probability (1 - similarity^rows)^bands. More rows leave fewer
    dissimilar pairs to compare, so as many are taken as the signature has values for.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    if percent == 100:
        return 1, SIGNATURE
    found = []
    for rows in range(1, SIGNATURE + 1):
        bands = math.floor(math.log(MISSED) / math.log1p(-(percent / 100) ** rows)) + 1
        if found and bands * rows > SIGNATURE:
            break
        found.append((bands, rows))
    return found[-1]


def _least_agreement(percent: int, size: int) -> int:
    """Equal signature values that similar enough sets fall below with a chance of about 1 in 10^6."""
    share = percent / 100
    return math.floor(size * share - 5 * math.sqrt(size * share * (1 - share)))


def _sign(batches: Iterator[pd.DataFrame], length: int, percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        chunk, held = [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text, length)
            chunk.append((doc_id, shingles))
            held += len(shingles)
            if held >= CHUNK:
                yield _signed(chunk, percent)
                chunk, held = [], 0
        if chunk:
            yield _signed(chunk, percent)


def _signed(chunk: list[tuple[int, np.ndarray]], percent: int) -> pd.DataFrame:
    n_bands, n_rows = banding(percent)
    sizes = np.array([len(s) for _, s in chunk])
    signature = super_minhash(np.concatenate([s for _, s in chunk]),
                              np.repeat(np.arange(len(chunk)), sizes), len(chunk), n_bands * n_rows)
    rows = signature.reshape(len(chunk), n_bands, n_rows)
    bands = np.arange(n_bands, dtype=np.uint64) + np.zeros((len(chunk), 1), dtype=np.uint64)
    for k in range(n_rows):
        bands = mix(bands) + rows[:, :, k]
    return pd.DataFrame({
        "doc_id": [i for i, _ in chunk], "n_shingles": sizes,
        "content": [xxh3_128_digest(s.tobytes()) for _, s in chunk],
        "bands": list(mix(bands).view(np.int64)),
        "sketch": [row.tobytes() for row in signature.astype(np.uint8)]})


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the documents which similar pairs connect.

    Walks from document to document. Each one is compared with all that are not reached yet, so
    every pair that could join two groups is compared on its full sets.
    """
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    member = np.zeros(codes.max() + 1, dtype=np.int64)
    rest, flat = np.arange(len(sets)), codes
    out, reached = [], []
    while len(rest):
        if reached:
            at = reached.pop()
        else:
            at, flat, rest = rest[0], flat[sizes[rest[0]]:], rest[1:]
            if not len(rest):
                break
        member[parts[at]] = 1
        starts = np.cumsum(sizes[rest]) - sizes[rest]
        common = np.add.reduceat(member[flat], starts)
        member[parts[at]] = 0
        near = (100 * common >= percent * (sizes[at] + sizes[rest] - common)) | (ids[rest] == ids[at])
        if near.any():
            reached += rest[near].tolist()
            out += [(int(ids[k]), int(ids[at])) for k in rest[near]]
            flat, rest = flat[np.repeat(~near, sizes[rest])], rest[~near]
    return out


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of near duplicates.

    Two documents are linked if their sets of ``length``-word shingles overlap by at least
    ``percent`` of their union; links are confirmed on the full sets. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (true for that document).

    Documents with equal sets form one class first. Of the classes that share a band, those whose
    whole signatures agree well enough become candidates, so chance matches do not chain unlike
    documents together. Candidates are verified in tasks of bounded size, so neither a large group
    of copies nor a long text has to fit one task. Null, empty and blank texts have no shingles and
    are linked with nothing. Rows that repeat a ``doc_id`` count as one document; a null
    ``doc_id`` stays alone with a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("binary").alias("text"))
    signed = stored(in_small_batches(texts).mapInPandas(
        lambda batches: _sign(batches, length, percent),
        "doc_id long, n_shingles long, content binary, bands array<long>, sketch binary"), "signatures")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = full.select("doc_id", "content").join(classes, "content").where(
        "doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    alone = full.join(classes.select("content", F.col("first").alias("doc_id")),
                      ["content", "doc_id"], "left_semi")
    n_bands, n_rows = banding(percent)
    agreeing = _least_agreement(percent, n_bands * n_rows)
    alike = close_members(
        alone.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key")),
        alone.select(F.col("doc_id").alias("id"), "sketch"), lambda x, y: (x == y).sum(axis=-1) >= agreeing)
    links = _verify(texts, alone, components(alike), length, percent)
    groups = components(copies.union(links))
    return (signed.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _verify(texts: DataFrame, signed: DataFrame, candidates: DataFrame, length: int,
            percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar documents within each group of candidates."""
    sizes = signed.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    members = stored(candidates.select(F.col("node").alias("id"), F.col("component").alias("key")).join(sizes, "id"),
                     "candidates")
    # Stored, so that Spark knows the size and moves only these texts if the ids can be broadcast.
    placed = stored(dealt(members, TASK_SHINGLES).select(F.col("id").alias("doc_id"), "key", "task"), "compared")

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("key"):
            sets = [shingle_set(t, length) for t in group["text"]]
            full = [k for k, s in enumerate(sets) if len(s)]
            if full:
                found += _linked(group["doc_id"].to_numpy()[full], [sets[k] for k in full], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return texts.join(placed, "doc_id").groupBy("task").applyInPandas(verify, "a long, b long")


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, and one row of each repeated ``doc_id``.

    Rows with a null ``doc_id`` all stay. What must go is stored first, so Spark knows its size
    and moves the texts only if that is too large to broadcast.
    """
    groups = stored(near_duplicates(docs, length, percent), "groups")
    dropped = stored(groups.where("NOT kept").select("doc_id").distinct(), "dropped")
    repeated = stored(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count()
                      .where("count > 1").select("doc_id"), "repeated")
    left = docs.join(dropped, "doc_id", "left_anti")
    again = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").union(again).select(*docs.columns)
