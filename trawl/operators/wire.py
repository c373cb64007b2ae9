"""The crawl-result wire format: keyed JSON messages.

A result is ``{"source_url", "status", "content", "discovered_urls"}`` where
``status`` is ``"Success"``, ``{"HttpError": code}`` or
``{"FetchError": text}`` and ``content`` is a string or ``null``.  Encoding
builds the status as a variant so ``to_json`` writes each form; decoding reads
the known fields as variants and checks their types, so malformed messages
are marked corrupt instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_urls() -> Column:
    return F.array().cast("array<string>")


def _status_json(status: Column, code: Column, error: Column) -> Column:
    return (F.when(status == "Success", F.lit('"Success"'))
             .when(status == "HttpError",
                   F.concat(F.lit('{"HttpError":'), code.cast("string"), F.lit("}")))
             .otherwise(F.to_json(F.struct(error.alias("FetchError")))))


def encode_results(results: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key, value)`` messages: key = UTF-8 source URL, value = JSON result.

    ``content`` is written as ``null`` when absent (never omitted) and
    ``discovered_urls`` keeps its order.  Columns named in ``keep`` (for
    example ``queue_partition`` and ``queue_offset``) pass through.
    """
    status = F.parse_json(_status_json(F.col("status"), F.col("http_status_code"), F.col("error")))
    body = F.struct(
        F.col("source_url").alias("source_url"),
        status.alias("status"),
        F.col("content").alias("content"),
        F.coalesce(F.col("discovered_urls"), empty_urls()).alias("discovered_urls"),
    )
    return results.select(
        F.encode(F.col("source_url"), "UTF-8").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        *keep,
    )


FIELDS = ("source_url", "status", "content", "discovered_urls")
# Strings may be as long as Spark can hold; only what RFC 8259 calls JSON is accepted.
STRICT = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _complete(text: Column, kind: str) -> Column:
    """``text`` read as ``kind``: ``value``, and ``end``, which is NULL unless it is exactly one JSON text.

    The text is put into an object, before a field that holds the text's own hash. That field can
    only be read if the text neither stops early nor goes on.
    """
    mark = F.xxhash64(text).cast("string")
    inside = F.concat(F.lit('{"value":'), text, F.lit(',"end":"'), mark, F.lit('"}'))
    found = F.from_json(inside, f"value {kind}, end string", STRICT)
    return F.struct(found["value"].alias("value"), F.nullif(F.coalesce(found["end"] == mark, F.lit(False)), F.lit(False)).alias("end"))


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value) == kind, F.lit(False))


def decode_results(messages: DataFrame) -> DataFrame:
    """Decode result messages into typed rows, marking malformed ones corrupt.

    Valid rows get ``source_url``, ``status`` (``Success`` / ``HttpError`` /
    ``FetchError``), ``http_status_code`` (HttpError only), ``error``
    (FetchError only), ``content`` and ``discovered_urls`` in the given order,
    with ``corrupt`` NULL.  Invalid rows have those NULL and ``corrupt`` set to
    the value as text.  Other message columns pass through; the key plays no
    part.  Other JSON fields are ignored, repeated or not; an object that repeats
    one of the four known fields is corrupt.
    """
    text = F.col("value").cast("string")
    rest = [c for c in messages.columns if c not in ("key", "value")]
    kind = f"struct<{','.join(f'{name}:variant' for name in FIELDS)}>"
    read = messages.select(*rest, "value", F.when(F.is_valid_utf8(text), text).alias("__text"))
    read = read.withColumn("__json", _complete(F.col("__text"), kind))
    source, status, content, links = (F.col(f"__json.value.{name}") for name in FIELDS)
    known = F.filter(F.json_object_keys("__text"), lambda name: name.isin(*FIELDS))
    code = F.try_variant_get(status, "$.HttpError", "bigint")
    is_success = _is(status, "STRING") & (F.try_variant_get(status, "$", "string") == "Success")
    is_http = (F.coalesce(F.schema_of_variant(status).rlike(r"^OBJECT<HttpError: (TINYINT|SMALLINT|INT|BIGINT)>$"), F.lit(False))
               & code.between(0, 65535))
    is_fetch = _is(status, "OBJECT<FetchError: STRING>")
    urls = F.try_variant_get(links, "$", "array<string>")
    valid = F.coalesce(
        F.col("__json.end") & (F.size(known) == F.size(F.array_distinct(known))) & _is(source, "STRING")
        & (is_success | is_http | is_fetch)
        & (content.isNull() | F.is_variant_null(content) | _is(content, "STRING"))
        & (_is(links, "ARRAY<STRING>") | _is(links, "ARRAY<VOID>")) & ~F.exists(urls, lambda x: x.isNull()), F.lit(False))
    checked = read.withColumn("__valid", valid)
    ok = F.col("__valid")
    return checked.select(
        *rest,
        F.when(ok, F.try_variant_get(source, "$", "string")).alias("source_url"),
        F.when(ok, F.when(is_success, "Success").when(is_http, "HttpError").otherwise("FetchError")).alias("status"),
        F.when(ok & is_http, code.cast("int")).alias("http_status_code"),
        F.when(ok & is_fetch, F.try_variant_get(status, "$.FetchError", "string")).alias("error"),
        F.when(ok, F.try_variant_get(content, "$", "string")).alias("content"),
        F.when(ok, urls).alias("discovered_urls"),
        F.when(~ok, F.make_valid_utf8(text)).alias("corrupt"),
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Every corrupt result message once, with its raw value and what is wrong with it.

    ``reason`` is ``encoding`` (no valid UTF-8), ``syntax`` (not one complete JSON text) or ``schema``
    (JSON, but no valid result). ``source_url`` is the message key as text, and ``recovered`` tells
    whether a newer valid result has that source URL.
    """
    once = messages.dropDuplicates(["topic", "queue_partition", "queue_offset"])
    decoded = decode_results(once.withColumn("raw", F.col("value")).withColumn("sender", F.col("key")))
    text, sender = F.col("raw").cast("string"), F.col("sender").cast("string")
    whole = _complete(F.when(F.is_valid_utf8(text), text), "string")["end"]
    bad = corrupt_results(decoded).select(
        "topic", "queue_partition", "queue_offset", "enqueued_at",
        F.when(F.is_valid_utf8(sender), sender).alias("source_url"), F.col("raw").alias("value"),
        F.when(~F.is_valid_utf8(text), "encoding").when(whole, "schema").otherwise("syntax").alias("reason"))
    newest = valid_results(decode_results(messages)).groupBy("source_url").agg(
        F.max(F.struct("enqueued_at", "queue_offset")).alias("newest"))
    return bad.join(newest, "source_url", "left").withColumn(
        "recovered", F.coalesce(F.col("newest") > F.struct("enqueued_at", "queue_offset"), F.lit(False))).select(
        "topic", "queue_partition", "queue_offset", "enqueued_at", "source_url", "value", "reason", "recovered")


def valid_results(decoded: DataFrame) -> DataFrame:
    """The decoded rows that are not corrupt."""
    return decoded.where(F.col("corrupt").isNull() & F.col("status").isNotNull())


def corrupt_results(decoded: DataFrame) -> DataFrame:
    """The quarantine: corrupt rows with their raw value, partition and offset."""
    return decoded.where(F.col("corrupt").isNotNull())
