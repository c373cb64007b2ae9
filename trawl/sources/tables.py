"""Readers for the crawler's tables and message topics, batch or streaming.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
files).  Message topics can also be read from Kafka with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl import schemas

# Bytes of new files that a micro-batch takes, unless a number of files is given.
BATCH_BYTES = 64 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream with its fixed schema.

    The stream source watches ``folder`` and takes files named
    ``<name>.parquet`` (a single file) or the files inside a folder of that
    name, so producers can keep adding files.  A micro-batch takes about
    ``BATCH_BYTES`` of them, as each has a fixed cost however small its files
    are, or ``max_files_per_trigger`` files if given.
    """
    schema = schema or schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if _is_folder(table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_folder(path: str) -> bool:
    """Local single files are watched through their folder; any other path
    (a local folder, or an object-store or HDFS prefix) is watched itself."""
    if "://" in path and not path.startswith("file:"):
        return True
    return os.path.isdir(path.removeprefix("file://").removeprefix("file:"))


def read_messages(spark: SparkSession, source: str, *, format: str = "parquet",
                  topic: str | None = None, options: dict[str, str] | None = None,
                  streaming: bool = False,
                  max_per_trigger: int | None = None) -> DataFrame:
    """Read a message topic as ``(key, value, topic, queue_partition,
    queue_offset, enqueued_at)``.

    ``format="kafka"``: ``source`` is the bootstrap server list and ``topic``
    the topic; reading starts from the earliest offset when the query has no
    recorded progress.  Otherwise ``source`` is a parquet path holding the
    same columns.  ``max_per_trigger`` bounds the input of one micro-batch
    (offsets for Kafka, files otherwise; see ``stream_table`` for files without it).
    """
    options = dict(options or {})
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic or "urls-to-crawl")
                  .option("startingOffsets", "earliest"))
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        df = reader.options(**options).load()
        return df.select(
            F.col("key"), F.col("value"), F.col("topic"),
            F.col("partition").alias("queue_partition"),
            F.col("offset").alias("queue_offset"),
            F.col("timestamp").alias("enqueued_at"),
        )
    if streaming:
        folder, _, file_name = source.rstrip("/").rpartition("/")
        name = file_name[: -len(".parquet")] if file_name.endswith(".parquet") else file_name
        return stream_table(spark, folder, name, schemas.MESSAGE, max_per_trigger)
    return spark.read.schema(schemas.MESSAGE).options(**options).parquet(source)
