"""Index, BM25 and ranking against brute-force computations."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trawl.operators import index

DOCS = [("d1", "the cat sat on the mat"), ("d2", "The dog; the CAT!"), ("d3", ""),
        ("d4", "dogs and cats and a dog"), ("d5", None), ("d6", "ΟΔΟΣ οδός 42")]


def _terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _bm25(docs, query, k1=1.2, b=0.75):
    toks = {d: _terms(t) for d, t in docs}
    n = len(toks)
    avgdl = sum(len(v) for v in toks.values()) / n
    df = Counter(t for v in toks.values() for t in set(v))
    out = {}
    for d, v in toks.items():
        tf = Counter(v)
        s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf[t] * (k1 + 1)
                / (tf[t] + k1 * (1 - b + b * len(v) / avgdl))
                for t in set(_terms(query)) if tf[t])
        if any(tf[t] for t in set(_terms(query))):
            out[d] = s
    return out


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame(DOCS, "doc_id string, text string")


def test_final_sigma_and_empty_documents_count(spark, corpus):
    ix = index.build_index(corpus, F.col("text"))
    assert ix.corpus_stats.first()["n_docs"] == 6
    terms = {r.term for r in ix.term_stats.collect()}
    assert "οδος" in terms and "οδός" in terms


def test_merged_index_equals_rebuild(spark):
    old = spark.createDataFrame([("a", "one two", 1, False), ("b", "two three", 1, False),
                                 ("c", "gone soon", 1, False)],
                                "doc_id string, text string, t long, dead boolean")
    new = spark.createDataFrame([("a", "four", 2, False), ("c", None, 2, True),
                                 ("b", "stale", 0, False)],
                                "doc_id string, text string, t long, dead boolean")
    old = old.withColumn("ts", F.timestamp_seconds("t"))
    new = new.withColumn("ts", F.timestamp_seconds("t"))
    merged = index.merge_indexes(
        index.build_index(old, F.col("text"), segment=0, version_ts="ts", tombstone=F.col("dead")),
        index.build_index(new, F.col("text"), segment=1, version_ts="ts", tombstone=F.col("dead")))
    alive = spark.createDataFrame([("a", "four"), ("b", "two three")], "doc_id string, text string")
    rebuilt = index.build_index(alive, F.col("text"))
    cols = ["term", "doc_id", "tf", "dl"]
    assert sorted(map(tuple, merged.postings.select(cols).collect())) == sorted(
        map(tuple, rebuilt.postings.select(cols).collect()))
    assert merged.corpus_stats.first().asDict() == rebuilt.corpus_stats.first().asDict()
