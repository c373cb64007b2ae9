"""Operators on pages and vectors, on small rows made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from trawl.llm import learned_partitions, main_text, metric_tree, url_rules

PAGE = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>News &amp; more</h1>"
        "<p>First  {n}<br>line<p>Second <b>part</b> {n}</article><footer>End</footer><script>x</script></body>")


def test_blocks_of_a_page():
    assert [b.text for b in main_text.page_blocks(PAGE.format(n=1))] == [
        "Home", "News & more", "First 1 line", "Second part 1", "End"]
    assert main_text.page_blocks(None) == [] == main_text.page_blocks("<!-- never closed <p>x</p>")


def test_main_text_leaves_out_what_surrounds_it(spark):
    rows = [(i, PAGE.format(n=i)) for i in range(40)] + [(100, None), (101, ""), (102, "<nav>only</nav>")]
    got = {r.page_id: r.main_text for r in
           main_text.main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[7] == "News & more\nFirst 7 line\nSecond part 7"
    assert got[100] == got[101] == got[102] == ""
    assert main_text.main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_url_rules_and_mined_combinations(spark):
    urls = {1: "http://A.com/x?q#f", 2: "http://example.com/en/1", 3: "https://www.example.com/en/1",
            4: "http://a.net/es/", 5: "http://a.net", 6: None, 7: "no scheme", 8: "http://x.com"}
    more = [(100 + i, f"http://bad.net/es/{i}") for i in range(50)] + [(200, "http://bad.net/x/es/1")]
    more += [(300 + i, f"http://good.net/en/{i}") for i in range(50)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(
        spark.createDataFrame([*urls.items(), *more], "page_id long, url string")).collect()}
    assert got[1] == ("a.com", "/x", "com/", "allow")
    assert got[2][2:] == ("example.com/en/", "block")
    assert got[3][2:] == ("www.example.com/en/", "allow")
    assert got[4][2:] == ("net/es/", "block")
    assert got[5] == ("a.net", "", None, "block")  # like all others of its host that a rule decides
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8] == ("x.com", "", None, "allow")
    assert got[200][2:] == (None, "block")  # by a mined combination


def _vectors(spark):
    draw = random.Random(9)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    rows += [(i, rows[50][1]) for i in range(400, 430)]  # ties with a query
    bad = [(1000, None), (1001, []), (1002, [1.0, None] * 4), (1003, [math.inf] * 8), (1004, [math.nan] * 8)]
    return rows, spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")


def _check(found, rows, score):
    by = dict(rows)
    for query in [i for i in by if i % 50 == 0]:
        scores = sorted(((-score(by[query], v), i) for i, v in by.items() if i != query))[:5]
        got = [(r.vec_id, r.score) for r in found if r.query_id == query]
        assert [i for i, _ in got] == [i for _, i in scores]


def test_exact_search_equals_brute_force(spark):
    rows, vectors = _vectors(spark)
    found = metric_tree.exact_top_k(vectors).orderBy("query_id", "rank").collect()
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    _check(found, whole, lambda a, b: sum(x * y for x, y in zip(a, b)))
    assert metric_tree.exact_top_k(vectors.limit(0)).count() == 0


def test_exact_search_with_very_large_components(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(100)]
    rows += [(i, [draw.gauss(0, 1) * 10.0**draw.choice([7, 9, 12]) for _ in range(4)]) for i in range(100, 120)]
    found = metric_tree.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 120, 20):
        scores = {i: min(max(sum(x * y for x, y in zip(whole[query], v)), -2**63), 2**63 - 1)
                  for i, v in whole.items() if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert got[query] == [(i, scores[i]) for i in best]


def test_tokens_that_always_occur_together(spark):
    # 30 path segments shared by the same URLs would give 2^30 combinations.
    shared = "/".join(f"part{chr(97 + k)}" for k in range(26)) + "/x/y/z/w"
    rows = [(i, f"http://a.net/es/{shared}/{i}") for i in range(60)] + [(i, f"http://a.com/{i}") for i in range(60, 2000)]
    rows += [(3000, f"http://a.net/{shared}"), (3001, "http://b.org/")]
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[3000] == got[0] == "block" and got[3001] == got[60] == "allow"
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_approximate_search_finds_most_neighbours(spark):
    rows, vectors = _vectors(spark)
    found = learned_partitions.nearest(vectors).collect()
    by, right, wanted = dict(rows), 0, 0
    for query in [i for i in by if i % 50 == 0]:
        a = by[query]
        best = sorted((-round(sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b), 12), i)
                      for i, b in by.items() if i != query)[:5]
        right += len({i for _, i in best} & {r.vec_id for r in found if r.query_id == query})
        wanted += 5
    assert right >= 0.9 * wanted
    ties = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 50]
    assert ties == [400, 401, 402, 403, 404]
    zero = vectors.withColumn("embedding", F.transform("embedding", lambda x: F.lit(0.0)))
    assert learned_partitions.nearest(zero).count() == 0
