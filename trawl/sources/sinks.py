"""Writers for message topics: Kafka or a Parquet folder, batch or streaming.

Messages are ``(key, value)`` binary columns, optionally with other columns
(Parquet keeps them; Kafka takes ``key``, ``value`` and optional ``headers``
and ``partition``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def write_messages(messages: DataFrame, target: str, *, format: str = "parquet",
                   topic: str | None = None, options: dict[str, str] | None = None,
                   mode: str = "append") -> None:
    """Publish a batch of messages.

    ``format="kafka"``: ``target`` is the bootstrap server list and ``topic``
    the topic (Kafka delivery is at least once, so readers must tolerate
    repeats).  Otherwise ``target`` is a folder and the messages are written
    as Parquet files.
    """
    if format == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).option("topic", topic)
         .options(**(options or {})).save())
        return
    messages.write.mode(mode).options(**(options or {})).parquet(target)


def stream_messages(messages: DataFrame, target: str, checkpoint: str, *,
                    format: str = "parquet", topic: str | None = None,
                    options: dict[str, str] | None = None) -> DataStreamWriter:
    """A stream writer publishing messages, with its checkpoint set.

    The Parquet file sink commits each micro-batch exactly once; the Kafka
    sink is at least once.  The caller chooses the trigger and starts it.
    """
    if format == "kafka":
        writer = (messages.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", target).option("topic", topic))
    else:
        writer = messages.writeStream.format("parquet").option("path", target)
    return writer.options(**(options or {})).option("checkpointLocation", checkpoint)
