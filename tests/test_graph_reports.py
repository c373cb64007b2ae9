"""Link-graph, frontier and index jobs against plain-Python versions.

Decoded results come from the decoder (itself checked against SQL); grouping,
newest-row selection, graphs and counts are redone here in Python.
"""

import pytest
import regex

from trawl.functions import markup, weburl
from trawl.plans import crawl_jobs, graph_jobs, search_jobs


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    return [r for r in crawl_jobs.decode_results(spark, sf001).collect() if r.corrupt is None]


def _newest(decoded):
    best = {}
    for r in decoded:
        url = weburl.normalize(r.source_url)[0]
        if url is None:
            continue
        key = (r.enqueued_at, r.queue_offset, r.queue_partition)
        if url not in best or key > best[url][0]:
            best[url] = (key, r)
    return {u: r for u, (_, r) in best.items()}


def _edges(decoded):
    edges = set()
    for url, r in _newest(decoded).items():
        if r.status == "Success":
            for link in r.discovered_urls:
                dst = weburl.normalize(link)
                if dst[0] is not None and dst[2] in ("http", "https"):
                    edges.add((url, dst[0]))
    return edges


def test_link_graph(spark, sf001, decoded):
    got = {tuple(r) for r in graph_jobs.link_graph(spark, sf001).collect()}
    assert got == _edges(decoded)


def test_top_linked_and_orphans(spark, sf001, decoded):
    edges = _edges(decoded)
    indeg = {}
    for s, d in edges:
        if s != d:
            indeg.setdefault(d, set()).add(s)
    ranked = sorted(((-len(v), u) for u, v in indeg.items()))[:100]
    want = [(i + 1, u, -n) for i, (n, u) in enumerate(ranked)]
    got = sorted(tuple(r) for r in graph_jobs.top_linked_pages(spark, sf001).collect())
    assert got == want
    pages = {u for u, r in _newest(decoded).items() if r.status == "Success"}
    linked = {d for s, d in edges if s != d}
    out = {}
    for s, d in edges:
        if s != d:
            out[s] = out.get(s, 0) + 1
    want_orphans = {(u, weburl.normalize(u)[1], out.get(u, 0)) for u in pages - linked}
    assert {tuple(r) for r in graph_jobs.orphan_pages(spark, sf001).collect()} == want_orphans


def test_search_index(spark, sf001, decoded):
    postings = {}
    for url, r in _newest(decoded).items():
        if r.status != "Success" or r.content is None:
            continue
        title, text = markup.title_and_text(r.content)
        terms = regex.findall(r"[\p{L}\p{N}]+", f"{title or ''} {text}".lower())
        for t in set(terms):
            postings[(t, url)] = (terms.count(t), len(terms))
    got = {(r.term, r.doc_id): (r.tf, r.dl)
           for r in search_jobs.build_search_index(spark, sf001).collect()}
    assert got == postings
