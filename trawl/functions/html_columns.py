"""HTML column functions: anchor links and visible text, Arrow-batched.

Each body is parsed once per function call on the executors; a NULL body
gives NULL, so callers pass NULL for responses that must not be parsed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.functions import markup


@F.pandas_udf(T.ArrayType(T.StringType()))
def _hrefs_udf(bodies: pd.Series) -> pd.Series:
    return pd.Series([markup.anchor_hrefs(b) for b in bodies], dtype=object)


@F.pandas_udf(T.StructType([T.StructField("title", T.StringType()), T.StructField("text", T.StringType())]))
def _text_udf(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([markup.title_and_text(b) for b in bodies], columns=["title", "text"])


def anchor_hrefs(body: Column) -> Column:
    """``array<string>`` of the href of every ``a`` element, in document order."""
    return _hrefs_udf(body)


def title_and_text(body: Column) -> Column:
    """``struct<title, text>``: the first title and the visible body text."""
    return _text_udf(body)
