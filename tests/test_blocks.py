"""Searches answered from index blocks against a search that reads every posting."""

import random

import pytest

from trawl.operators import index
from trawl.plans import search_jobs


def _ranked(rows):
    """Per query its hits; equal scores may come in either order."""
    return {(r.query_id, r["rank"]): pytest.approx((r.bm25, r.authority, r.score), rel=1e-9, abs=1e-9) for r in rows}


def _values(rows):
    return {(r.query_id, r["rank"]): (r.bm25, r.authority, r.score) for r in rows}


def test_blocks_of_the_crawled_pages(spark, sf001):
    got = search_jobs.build_block_index(spark, sf001).collect()
    postings = {}
    for r in search_jobs.build_search_index(spark, sf001).collect():
        postings.setdefault(r.term, []).append(r.doc_id)
    by_term = {}
    for r in sorted(got, key=lambda r: (r.term, r.block)):
        by_term.setdefault(r.term, []).append(r)
    assert set(by_term) == set(postings)
    for term, docs in postings.items():
        docs.sort()
        want = [docs[i:i + 128] for i in range(0, len(docs), 128)]
        assert [(r.block, r.first_doc_id, r.last_doc_id, r.n_postings) for r in by_term[term]] == [
            (i, part[0], part[-1], len(part)) for i, part in enumerate(want)]
