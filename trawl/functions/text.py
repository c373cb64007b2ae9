"""Term functions shared by the index and the query side, all JVM built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters (L) and numbers (N).
TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """``array<string>`` of the lower-cased terms of ``text`` in order.

    Lower-casing is the locale-independent Unicode full case mapping (final
    sigma included); there is no stemming, stop-word removal or Unicode
    normalization.  NULL text gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def distinct_terms(text: Column) -> Column:
    """The distinct terms of ``text`` sorted by code point."""
    return F.array_sort(F.array_distinct(terms(text)))


def query_key(text: Column) -> Column:
    """Distinct sorted terms joined by spaces; NULL when there are none."""
    t = distinct_terms(text)
    return F.when(F.size(t) > 0, F.array_join(t, " "))
