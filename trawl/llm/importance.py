"""Draw the documents that look most like a target: importance resampling over hashed n-grams.

Texts are split, numbered and hashed with Arrow kernels, one slice of a batch at a time. Each
distinct word and word pair of a slice is hashed once; all its uses take the result by number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.llm.common import stored

# Everything but digits, letters and characters beyond ASCII; A-Z are a-z by then.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of text split together, unless one text is longer.
SLICE = 4_000_000


class Features(NamedTuple):
    """Buckets of the words and word pairs of some texts, and where each text's begin."""

    words: np.ndarray
    pairs: np.ndarray
    word_starts: np.ndarray
    pair_starts: np.ndarray


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of bounded size."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def features(texts: pa.Array, buckets: int) -> Features:
    """Hash all runs of one or two consecutive words of each text into buckets."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN_WORDS)
    coded = pc.list_flatten(parts).dictionary_encode()
    owner = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    known = coded.dictionary.cast(pa.large_binary()).to_pylist()
    # A text that starts or ends between words has an empty part there.
    full = np.fromiter(map(len, known), np.int64, len(known))[word] > 0
    word, owner = word[full], owner[full]

    heads = np.fromiter(map(crc32, known), np.int64, len(known))
    inside = owner[1:] == owner[:-1]
    pair = pa.array(word[:-1][inside] * len(known) + word[1:][inside]).dictionary_encode()
    first, second = np.divmod(pair.dictionary.to_numpy(), max(len(known), 1))
    tails = [b" " + w for w in known]
    both = np.fromiter((crc32(tails[b], a) for a, b in zip(heads[first].tolist(), second.tolist())),
                       np.int64, len(first))
    edges = np.arange(len(texts) + 1)
    return Features(
        pc.take(pa.array(heads % buckets), pa.array(word)).to_numpy(),
        pc.take(pa.array(both % buckets), pair.indices).to_numpy(),
        np.searchsorted(owner, edges), np.searchsorted(owner[1:][inside], edges))


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket. Every task hands over at most one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch.column("text")):
                found = features(part, buckets)
                total += np.bincount(found.words, minlength=buckets)
                total += np.bincount(found.pairs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target, in thousandths of a natural logarithm."""
    s_all, t_all, buckets = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def _sums(gains: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's run of gains."""
    return np.diff(np.concatenate([[0], np.cumsum(gains)])[starts])


def _weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _slices(batch.column("text")):
                found = features(part, len(gains))
                words = np.diff(found.word_starts)
                n = words + np.diff(found.pair_starts)
                total = _sums(gains[found.words], found.word_starts) + _sums(gains[found.pairs], found.pair_starts)
                ids = batch.column("doc_id").slice(start, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])
                start += len(part)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(place)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, by their likeness to ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row. A text's
    features are its words and pairs of neighbouring words, hashed into ``buckets``; ``weight`` is the
    floored mean over them of the log ratio between target and documents, 0 without features. The
    score adds Gumbel noise, so the highest scores are a draw in proportion to the weights. ``rank``
    counts the drawn rows from 1, ties to the smaller ``doc_id``, and is null for the others.

    Null and empty texts have no features. Texts of fewer than ``least_words`` words are not drawn,
    and neither are rows without a ``doc_id``, whose score is null. Repeated rows are drawn one by
    one. Without any target text all documents are weighed against an even target.

    Only one number per bucket reaches the Spark driver. Ranks need no global sort: scores are
    whole numbers, and noise spreads them, so no score holds more than a small share of the rows.
    """
    gains = bucket_gains(_bucket_counts(docs, buckets), _bucket_counts(target, buckets))
    scored = stored(_weigh(docs, gains).withColumn("score", F.col("weight") + _noise(seed)), "weighed")
    can_win = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # One row per score: some tens of thousands, however many documents there are.
    counts = scored.where(can_win).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy())
    places = counts.select("score", (F.sum("n").over(higher) - F.col("n")).alias("above"),
                           F.floor(percent * total / 100).alias("wanted"))
    winning = F.broadcast(places.where("above < wanted").withColumnRenamed("score", "__score"))
    joined = scored.join(winning, can_win & (F.col("score") == F.col("__score")), "left")
    in_score = Window.partitionBy("score").orderBy("doc_id")
    drawn = joined.where("above IS NOT NULL").withColumn("rank", F.col("above") + F.row_number().over(in_score))
    columns = ["doc_id", "n_features", "weight", "score"]
    return drawn.select(*columns, F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).alias("rank")).union(
        joined.where("above IS NULL").select(*columns, F.lit(None).cast("long").alias("rank")))
