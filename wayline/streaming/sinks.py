"""Generic stream sinks: publish every changed row as one JSON message, or print to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wayline.sources.topics import Topic, json_value, publish_batch
from wayline.streaming.changelog import batches


def publish_stream(stream: DataFrame, topic: Topic, checkpoint: str, mode: str = "update",
                   trigger: dict | None = None) -> StreamingQuery:
    """One JSON message per emitted row, in ``update`` or ``append`` mode.

    With a broker the rows go through Spark's Kafka sink; offline each trigger's messages are written to
    the topic folder under ``batch=<id>``, which a retried trigger overwrites.
    """
    if topic.servers:
        writer = (stream.select(json_value(stream).alias("value")).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name))
    else:
        writer = stream.writeStream.foreachBatch(batches(lambda df, i: publish_batch(df, topic, i)))
    writer = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def print_stream(stream: DataFrame, truncate: bool = True, mode: str = "update",
                 trigger: dict | None = None) -> StreamingQuery:
    """Print each trigger's changed rows to the console (for inspection, not for production output)."""
    writer = stream.writeStream.format("console").outputMode(mode).option("truncate", str(truncate).lower())
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
