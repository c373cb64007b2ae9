"""URL parsing and resolution by the URL Standard, in Python and on Spark."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trawl.functions import urls, weburl

BASE = "https://a.test/d/p.html?x=1#top"

RESOLVE_CASES = [
    ("/about", "https://a.test/about"),
    ("q.html#s", "https://a.test/d/q.html"),
    ("../../up", "https://a.test/up"),
    ("", "https://a.test/d/p.html?x=1"),
    ("#s", "https://a.test/d/p.html?x=1"),
    ("?y=2", "https://a.test/d/p.html?y=2"),
    ("//b.test", "https://b.test/"),
    ("HTTP://B.Test:80/A", "http://b.test/A"),
    ("/für", "https://a.test/f%C3%BCr"),
    ("/a b", "https://a.test/a%20b"),
    ("/a%20b", "https://a.test/a%20b"),
    ("a//b", "https://a.test/d/a//b"),
    ("\\c", "https://a.test/c"),
    ("mailto:x@a.test", "mailto:x@a.test"),
    ("javascript:void(0)", "javascript:void(0)"),
    ("tel:+15551234", "tel:+15551234"),
    ("http://", None),
    ("http://b.test:99999/", None),
]

NORMALIZE_CASES = [
    ("HTTPS://A.EXAMPLE:443/x", "https://a.example/x", "a.example"),
    ("  http://a.example/p#frag \n", "http://a.example/p", "a.example"),
    ("http://a.example", "http://a.example/", "a.example"),
    ("http://a.example/x/./y/../z", "http://a.example/x/z", "a.example"),
    ("https://a.example/dríndhém", "https://a.example/dr%C3%ADndh%C3%A9m", "a.example"),
    ("http://a.example:8080/", "http://a.example:8080/", "a.example"),
    ("mailto:x@a.example", "mailto:x@a.example", None),
    ("ftp://a.example/pub/f.txt", "ftp://a.example/pub/f.txt", "a.example"),
    ("http://a.exa\tmple/", "http://a.example/", "a.example"),
]

BAD = ["", "not a url", "https//a.example", "/relative/only", "a.example/about", "htp//broken",
       "http://a b/", "http://[::1/"]


@pytest.mark.parametrize("href,want", RESOLVE_CASES)
def test_resolve_python(href, want):
    assert weburl.resolve(weburl.normalize(BASE)[0], href)[0] == want


@pytest.mark.parametrize("text,url,host", NORMALIZE_CASES)
def test_normalize_python(text, url, host):
    got = weburl.normalize(text)
    assert got[0] == url and got[1] == host and got[3] is None


@pytest.mark.parametrize("text", BAD)
def test_unparsable(text):
    url, host, _, error = weburl.normalize(text)
    assert url is None and host is None and error.startswith("URL parsing error: ")


def test_resolve_on_spark_matches_python(spark):
    rows = [(weburl.normalize(BASE)[0], h) for h, _ in RESOLVE_CASES]
    df = spark.createDataFrame(rows, "base string, href string")
    got = [r[0] for r in df.select(urls.resolve_url(F.col("base"), F.col("href"))["url"]).collect()]
    assert got == [w for _, w in RESOLVE_CASES]


def test_normalize_on_spark_matches_python(spark):
    texts = [t for t, _, _ in NORMALIZE_CASES] + BAD + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(urls.normalize_url(F.col("s")).alias("p")).select("p.*").collect()
    for text, row in zip(texts, got):
        want = weburl.normalize(text)
        assert (row["url"], row["host"], row["error"]) == (want[0], want[1], want[3])


segment = st.text(alphabet=st.sampled_from(list("abcXYZ019-._~%/?=&#é ü'\"<>")), max_size=12)
hosts = st.sampled_from(["a.example", "B.Example", "x-1.test", "127.0.0.1", "h.test."])


@settings(max_examples=300, deadline=None)
@given(scheme=st.sampled_from(["http", "https", "HTTP"]), host=hosts,
       port=st.sampled_from(["", ":80", ":443", ":8080"]), rest=segment)
def test_normalizing_is_idempotent(scheme, host, port, rest):
    url = weburl.normalize(f"{scheme}://{host}{port}/{rest}")[0]
    if url is not None:
        assert weburl.normalize(url)[0] == url


def test_fast_path_agrees_with_python_on_real_urls(spark, sf001):
    """Every URL of the queue and archive: the JVM fast path and the Python
    parser must give the same url and host."""
    from trawl.sources.tables import read_table
    q = read_table(spark, sf001, "url_queue").select(F.col("value").cast("string").alias("s"))
    s = read_table(spark, sf001, "fetch_snapshot").select(F.col("url").alias("s"))
    rows = q.union(s).where(F.col("s").isNotNull() & F.is_valid_utf8("s")).distinct()
    got = rows.select("s", urls.normalize_url(F.col("s")).alias("p")).collect()
    for r in got:
        want = weburl.normalize(r["s"])
        assert (r["p"]["url"], r["p"]["host"]) == (want[0], want[1]), r["s"]
