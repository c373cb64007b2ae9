"""URL column functions: WHATWG normalization and link resolution on Spark.

Most URLs a crawler sees are already canonical absolute HTTP(S) URLs or plain
root-relative links.  Those are recognised by a Java regex and rebuilt with
built-in string functions, so they never leave the JVM.  Every other string
goes to an Arrow-batched pandas UDF over ``trawl.functions.weburl``.  Rows
taken by the fast path reach the UDF as NULL, because Spark evaluates a
Python UDF on every row whatever ``when`` surrounds it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.functions import weburl

PARSED_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in ("url", "host", "scheme", "error")])
RESOLVED_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in ("url", "host", "scheme")])

# A canonical absolute http(s) URL: lower-case scheme and host, no port, no
# user info, a host whose last label starts with a letter (so it is not an
# IPv4 address) and path and query characters that the URL Standard leaves
# unencoded.  Anything after '#' is the fragment and is dropped.
_PATH_CHARS = r"[A-Za-z0-9!$%&'()*+,\-./:;=@\[\]_|~]"
_QUERY_CHARS = r"[A-Za-z0-9!$%&()*+,\-./:;=?@\[\\\]^_`{|}~]"
_FAST_ABSOLUTE = (
    r"(?s)^(https?)://((?:[a-z0-9-]+\.)*[a-z][a-z0-9-]*\.?)"
    r"(/" + _PATH_CHARS + r"*)?(\?" + _QUERY_CHARS + r"*)?(#.*)?$"
)
# A root-relative link such as '/a/b?c' (not '//host').
_FAST_ROOT_RELATIVE = r"(?s)^(/(?!/)" + _PATH_CHARS + r"*)?(\?" + _QUERY_CHARS + r"*)?(#.*)?$"
# A path segment that is '.' or '..', possibly percent-encoded: not canonical.
_DOT_SEGMENT = r"/(\.|%2[eE]){1,2}(/|$)"


@F.pandas_udf(PARSED_TYPE)
def _parse_udf(urls: pd.Series) -> pd.DataFrame:
    rows = [weburl.normalize(u) if u is not None else (None, None, None, None) for u in urls]
    return pd.DataFrame(rows, columns=["url", "host", "scheme", "error"])


@F.pandas_udf(RESOLVED_TYPE)
def _resolve_udf(bases: pd.Series, hrefs: pd.Series) -> pd.DataFrame:
    rows = [
        weburl.resolve(b, h) if b is not None and h is not None else (None, None, None)
        for b, h in zip(bases, hrefs)
    ]
    return pd.DataFrame(rows, columns=["url", "host", "scheme"])


def _fast_absolute(s: Column) -> tuple[Column, Column, Column, Column]:
    """(matched, url, host, scheme) for strings the JVM path can normalize."""
    path = F.regexp_extract(s, _FAST_ABSOLUTE, 3)
    matched = (
        s.rlike(_FAST_ABSOLUTE)
        & ~path.rlike(_DOT_SEGMENT)
        & ~F.regexp_extract(s, _FAST_ABSOLUTE, 2).contains("xn--")
    )
    scheme = F.regexp_extract(s, _FAST_ABSOLUTE, 1)
    host = F.regexp_extract(s, _FAST_ABSOLUTE, 2)
    url = F.concat(
        scheme, F.lit("://"), host,
        F.when(path == "", F.lit("/")).otherwise(path),
        F.regexp_extract(s, _FAST_ABSOLUTE, 4),
    )
    return matched, url, host, scheme


def normalize_url(s: Column) -> Column:
    """Parse a string as an absolute URL.

    Returns ``struct<url, host, scheme, error>``: ``url`` is the WHATWG
    serialization without the fragment, ``host`` the serialized host (NULL for
    hosts-less URLs such as ``mailto:``), and on failure only ``error`` is set,
    starting with ``URL parsing error: ``.  A NULL input gives all NULLs.
    """
    matched, url, host, scheme = _fast_absolute(s)
    slow = _parse_udf(F.when(~matched, s))
    return F.when(
        matched,
        F.struct(url.alias("url"), host.alias("host"), scheme.alias("scheme"),
                 F.lit(None).cast("string").alias("error")),
    ).otherwise(slow)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` (a normalized URL) by the URL Standard.

    Returns ``struct<url, host, scheme>`` with the fragment removed, or all
    NULLs when the reference does not resolve (bad port, empty host, ...).
    """
    abs_matched, abs_url, abs_host, abs_scheme = _fast_absolute(href)
    base_matched, _, base_host, base_scheme = _fast_absolute(base)
    root_path = F.regexp_extract(href, _FAST_ROOT_RELATIVE, 1)
    root_matched = (
        base_matched
        & href.rlike(_FAST_ROOT_RELATIVE)
        & ~root_path.rlike(_DOT_SEGMENT)
        & (F.length(href) > 0)
        & ~href.startswith("#")
        & ~href.startswith("?")
    )
    root_url = F.concat(
        base_scheme, F.lit("://"), base_host,
        F.when(root_path == "", F.lit("/")).otherwise(root_path),
        F.regexp_extract(href, _FAST_ROOT_RELATIVE, 2),
    )
    fast = abs_matched | root_matched
    slow = _resolve_udf(F.when(~fast, base), F.when(~fast, href))
    return (
        F.when(abs_matched, F.struct(abs_url.alias("url"), abs_host.alias("host"),
                                     abs_scheme.alias("scheme")))
        .when(root_matched, F.struct(root_url.alias("url"), base_host.alias("host"),
                                     base_scheme.alias("scheme")))
        .otherwise(slow)
    )


def is_http(url: Column) -> Column:
    """True for normalized http and https URLs."""
    return url.startswith("http://") | url.startswith("https://")


def url_origin(url: Column) -> Column:
    """The origin ``scheme://host[:port]`` of a normalized hierarchical URL.

    A user name and password are no part of it.
    """
    origin = F.regexp_extract(url, r"^([a-z][a-z0-9+.\-]*://[^/?#]*)", 1)
    return F.regexp_replace(origin, "://.*@", "://")
