"""Live fetching, one request per message: grouped by host, paced, and never repeated by later steps."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.operators import crawl, ordered

Answer = tuple[int | None, str | None]
# Requests of one host that one task makes, one after the other.
RUN_LENGTH = 10_000
# Responses that a task holds before it hands them to Spark.
RESPONSES_HELD = 64


def scheduled(asked: DataFrame, delay_s: float = 1.0, run_length: int = RUN_LENGTH) -> DataFrame:
    """Add ``offset_s``, the start of each request within its host, and deal requests out by host.

    ``asked`` has ``url`` and ``host`` from ``normalize_urls``. Requests of a host are ``delay_s`` apart
    in the order of their URLs. A host with more than ``run_length`` requests is split into runs that
    follow each other in time, so that its responses are held by many tasks.
    """
    keyed = asked.withColumn("__host", F.coalesce("host", "url", F.xxhash64(*asked.columns).cast("string")))
    slots = ordered.numbered(keyed.withColumn("__url", F.coalesce("url", F.lit(""))), "__host", ["__url"])
    # A fixed number of tasks: Spark would join them by the size of the requests, not of the responses.
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (slots.withColumn("offset_s", F.col("number") * float(delay_s))
            .repartition(tasks, "__host", F.floor(F.col("number") / run_length))
            .sortWithinPartitions("offset_s").drop("__host", "__url", "number"))


def waiting(fetch: Callable[[dict], Answer], start: float | None = None) -> Callable[[dict], Answer]:
    """``fetch`` that starts no request before ``start`` (seconds since 1970; now) plus its ``offset_s``."""
    begin = time.time() if start is None else start

    def run(request: dict) -> Answer:
        time.sleep(max(0.0, begin + request["offset_s"] - time.time()))
        return fetch(request)
    return run


def fetch_requests(asked: DataFrame, fetch: Callable[[dict], Answer], path: str,
                   context: tuple[str, ...] = (), delay_s: float = 1.0,
                   run_length: int = RUN_LENGTH) -> DataFrame:
    """Make one request for each row of ``asked`` whose URL parses, and keep the responses at ``path``.

    ``fetch`` runs on the executors. It gets ``url``, ``offset_s`` and the columns named in ``context``
    as a dict, and returns status and body or raises; the exception's text becomes the row's error. No
    failed request is made again. Returned are the rows without ``context``, with ``http_status_code``,
    ``body`` and ``error``, read from ``path``, so later steps cause no requests. Only the requests of a
    task whose executor was lost are made twice.
    """
    planned = scheduled(asked, delay_s, run_length)
    kept = [f for f in planned.schema if f.name not in context]
    answer = T.StructType([T.StructField("http_status_code", T.IntegerType()),
                           T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])
    names = [f.name for f in kept]
    passed = ["url", "offset_s", *context]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, RESPONSES_HELD):
                part = batch.slice(first, RESPONSES_HELD)
                answers = [_answer(fetch, request, wrong) for request, wrong in
                           zip(part.select(passed).to_pylist(), part.column("url_error").to_pylist())]
                codes, bodies, errors = zip(*answers)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names), pa.array(codes, pa.int32()),
                     pa.array(bodies, pa.string()), pa.array(errors, pa.string())],
                    names=[*names, *answer.names])

    planned.mapInArrow(run, T.StructType([*kept, *answer])).write.parquet(path)
    return asked.sparkSession.read.parquet(path)


def _answer(fetch: Callable[[dict], Answer], request: dict, url_error: str | None
            ) -> tuple[int | None, str | None, str | None]:
    if request["url"] is None:
        return None, None, url_error
    try:
        return *fetch(request), None
    except Exception as failure:
        return None, None, crawl.REQUEST_ERROR + (str(failure) or type(failure).__name__)


def archived_response(request: dict) -> Answer:
    """A fetch function that stands in for the web: it gives the archived answer that comes with the request."""
    archived = request["archived"]
    if archived is None:
        raise LookupError("not in snapshot")
    if archived["http_status_code"] is None:
        raise ConnectionError(archived["error"] or "")
    return archived["http_status_code"], archived["body"]


def with_archive(asked: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``archived``: the latest archived answer of each row's URL, NULL where there is none."""
    answers = crawl.archived_answers(asked.where(F.col("url").isNotNull()), snapshot).select(
        F.col("url").alias("__url"), F.struct("http_status_code", "body", "error").alias("archived"))
    # Unparsable URLs match nothing; a key of their own keeps them from meeting in one task.
    key = F.coalesce("url", F.xxhash64(*asked.columns).cast("string"))
    return asked.join(answers, key == F.col("__url"), "left").drop("__url")
