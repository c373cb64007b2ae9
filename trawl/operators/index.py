"""Inverted index: text extraction, tokens, postings and statistics.

An index is a set of tables:

* ``postings``   (term, doc_id, tf, dl, segment): one row per term and document
* ``doc_stats``  (doc_id, dl, segment, version_ts, version_seq): one row per document
  version; ``dl`` NULL marks a tombstone (a page whose re-crawl failed)
* ``doc_terms``  (doc_id, terms, segment): the forward index used for snippets
* ``term_stats`` (term, df, cf) and ``corpus_stats`` (n_docs, avgdl)

Postings stay one row per (term, document), never one array per term, so a
common term's long posting list spreads over many tasks.  Segments are merged
by keeping each document's newest version, which equals a full rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.functions import html_columns
from trawl.functions.text import terms
from trawl.session import in_small_batches


@dataclass
class Index:
    postings: DataFrame
    doc_stats: DataFrame
    doc_terms: DataFrame
    term_stats: DataFrame
    corpus_stats: DataFrame

    def write(self, path: str, partitions: int | None = None) -> None:
        """Write the tables under ``path``; postings are range-partitioned and
        sorted by term so a lookup of a few terms skips most row groups."""
        postings = self.postings
        postings = (postings.repartitionByRange(partitions, "term") if partitions
                    else postings.repartitionByRange("term"))
        postings.sortWithinPartitions("term", "doc_id").write.parquet(
            f"{path}/postings")
        self.doc_stats.write.parquet(f"{path}/doc_stats")
        self.doc_terms.write.parquet(f"{path}/doc_terms")
        self.term_stats.write.parquet(f"{path}/term_stats")
        self.corpus_stats.write.parquet(f"{path}/corpus_stats")


def read_index(spark, path: str) -> Index:
    return Index(*(spark.read.parquet(f"{path}/{name}") for name in
                   ("postings", "doc_stats", "doc_terms", "term_stats", "corpus_stats")))


def extract_text(docs: DataFrame, content: str = "content") -> DataFrame:
    """Add ``title`` and ``text`` parsed from the HTML in ``content``."""
    parsed = "__text"
    return (in_small_batches(docs).withColumn(parsed, html_columns.title_and_text(F.col(content)))
                .withColumn("title", F.col(f"{parsed}.title"))
                .withColumn("text", F.col(f"{parsed}.text"))
                .drop(parsed))


def indexed_text(title: str = "title", text: str = "text") -> F.Column:
    """Title and text joined by one space (NULL title read as empty)."""
    return F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                    F.coalesce(F.col(text), F.lit("")))


def tokenize(docs: DataFrame, text_col: F.Column, doc_id: str = "doc_id") -> DataFrame:
    """One row per term occurrence: ``doc_id``, ``pos`` (0-based), ``term``."""
    return docs.select(doc_id, F.posexplode(terms(text_col)).alias("pos", "term")).withColumn(
        "pos", F.col("pos").cast("int"))


def build_index(docs: DataFrame, text_col: F.Column, doc_id: str = "doc_id",
                segment: int = 0, version_ts: str | None = None,
                tombstone: F.Column | None = None, version_seq: str | None = None) -> Index:
    """Index ``docs``; ``text_col`` gives the text of a document.

    Rows where ``tombstone`` is true become tombstones: a ``doc_stats`` row
    with NULL ``dl`` and no postings.  Documents without terms still count.
    """
    ts = F.col(version_ts) if version_ts else F.lit(None).cast("timestamp")
    seq = F.col(version_seq).cast("long") if version_seq else F.lit(0).cast("long")
    dead = tombstone if tombstone is not None else F.lit(False)
    base = docs.select(F.col(doc_id).alias("doc_id"), ts.alias("version_ts"), seq.alias("version_seq"),
                       dead.alias("dead"), F.when(~dead, terms(text_col)).alias("terms"))
    live = base.where(~F.col("dead"))
    doc_stats = base.select("doc_id", F.when(~F.col("dead"), F.size("terms")).cast("int").alias("dl"),
                            F.lit(segment).cast("long").alias("segment"), "version_ts", "version_seq")
    doc_terms = live.select("doc_id", "terms", F.lit(segment).cast("long").alias("segment"))
    postings = (live.select("doc_id", F.size("terms").cast("int").alias("dl"),
                            F.explode("terms").alias("term"))
                    .groupBy("term", "doc_id", "dl").agg(F.count("*").cast("int").alias("tf"))
                    .select("term", "doc_id", "tf", "dl", F.lit(segment).cast("long").alias("segment")))
    return _with_stats(postings, doc_stats, doc_terms)


def _with_stats(postings: DataFrame, doc_stats: DataFrame, doc_terms: DataFrame) -> Index:
    live_docs = doc_stats.where(F.col("dl").isNotNull())
    term_stats = postings.groupBy("term").agg(F.count("*").alias("df"),
                                              F.sum("tf").cast("long").alias("cf"))
    corpus = live_docs.agg(F.count("*").alias("n_docs"),
                           F.coalesce(F.avg("dl"), F.lit(0.0)).alias("avgdl"))
    return Index(postings, doc_stats, doc_terms, term_stats, corpus)


def merge_indexes(*indexes: Index) -> Index:
    """Merge segments: each document keeps its newest version.

    Newest is the greatest ``(version_ts, version_seq, segment)``; a newest version that
    is a tombstone removes the document.  Old postings of replaced documents
    are dropped with a semi-join on ``(doc_id, segment)``, and statistics are
    recomputed, so the result equals indexing the surviving versions afresh.
    """
    stats = indexes[0].doc_stats
    postings = indexes[0].postings
    doc_terms = indexes[0].doc_terms
    for ix in indexes[1:]:
        stats = stats.unionByName(ix.doc_stats)
        postings = postings.unionByName(ix.postings)
        doc_terms = doc_terms.unionByName(ix.doc_terms)
    newest = (stats.groupBy("doc_id")
                   .agg(F.max_by(F.struct("dl", "segment", "version_ts", "version_seq"),
                                 F.struct("version_ts", "version_seq", "segment")).alias("r"))
                   .select("doc_id", "r.dl", "r.segment", "r.version_ts", "r.version_seq"))
    live = newest.where(F.col("dl").isNotNull()).select("doc_id", "segment")
    merged_postings = postings.join(live, ["doc_id", "segment"], "left_semi")
    merged_terms = doc_terms.join(live, ["doc_id", "segment"], "left_semi")
    return _with_stats(merged_postings, newest, merged_terms)


def for_terms(index: Index, wanted: DataFrame) -> Index:
    """``index`` with the postings and statistics of the terms in ``wanted (term)`` only.

    ``wanted`` is sent to all tasks, so Spark drops other terms before it counts or moves any. Documents
    and corpus statistics stay whole, and so do the scores of these terms.
    """
    wanted = F.broadcast(wanted.select("term").distinct())
    return replace(index, postings=index.postings.join(wanted, "term", "left_semi"),
                   term_stats=index.term_stats.join(wanted, "term", "left_semi"))


def document_metadata(docs: DataFrame) -> DataFrame:
    """``doc_id, host, title, dl, content_key, fetched_at`` per document.

    ``docs`` carries ``doc_id``, ``host``, ``title``, ``dl`` and
    ``fetched_at``; ``content_key`` is the hex SHA-256 of the doc_id, the
    name of its body in the content store.
    """
    return docs.select("doc_id", "host", "title", F.col("dl").cast("int").alias("dl"),
                       F.sha2(F.col("doc_id"), 256).alias("content_key"), "fetched_at")


def approx_top_terms(tokens: DataFrame, k: int = 100, max_tracked: int = 16384) -> DataFrame:
    """The ``k`` most frequent terms by a mergeable frequent-items sketch.

    Each task summarizes its occurrences in a sketch tracking at most
    ``max_tracked`` items and the sketches are merged; no per-term shuffle or
    exact count is done.  Counts are within about ``3.5 / max_tracked`` of the
    total number of occurrences.
    """
    top = tokens.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("approx_cf"))
