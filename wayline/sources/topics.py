"""Broker topics: subscribe, encode and publish.

The broker connector is optional. Where it is missing (as in an offline test), a topic is a folder: records
are read as a file stream with the broker's record columns, and published messages are compressed JSON-lines files,
one folder per micro-batch so that a retried batch overwrites its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.avro import to_avro
from wayline.schemas import MESSAGE_JSON, TOPIC_RECORD


@dataclass(frozen=True)
class Topic:
    """A topic on a broker (``servers`` set) or, offline, a folder of record or message files."""

    name: str
    servers: str | None = None
    folder: str | None = None


def read_topic(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest record; columns are the broker's record columns."""
    if topic.servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                  .option("subscribe", topic.name).option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(topic.folder)


def json_value(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Each row as one JSON object (NULL fields left out, times in ISO-8601 with milliseconds)."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]))


def encode_messages(messages: DataFrame) -> DataFrame:
    """Sensor messages as JSON payloads ready to replay to a topic: (timestamp, value binary)."""
    payload = F.to_json(F.struct("senderName", "location", "findTimestamp", "odomData", "wifiData"))
    return messages.select(F.col("timestampKafkaIn").alias("timestamp"), F.encode(payload, "UTF-8").alias("value"))


def encode_messages_avro(messages: DataFrame) -> DataFrame:
    """Sensor messages as bare Avro datums, the live topic's payloads: (timestamp, value binary).

    The record has no unions, so messages with a NULL field, pose or signal have no such form and are left out.
    """
    payload = to_avro(F.struct(*MESSAGE_JSON.fieldNames()), MESSAGE_JSON)
    return messages.select(F.col("timestampKafkaIn").alias("timestamp"), payload.alias("value")).where(F.col("value").isNotNull())


def write_records(df: DataFrame, topic: Topic) -> None:
    """Append records with binary values to a topic. Offline they are Parquet files that ``read_topic`` reads back."""
    if topic.servers:
        write_messages(df, topic)
    else:
        df.write.mode("append").parquet(topic.folder)


def write_messages(df: DataFrame, topic: Topic, batch_id: int | None = None) -> None:
    """Publish a batch of rows with a ``value`` column (and optional ``key``) to a topic."""
    if topic.servers:
        (df.select(*[c for c in ("key", "value") if c in df.columns]).write.format("kafka")
         .option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name).save())
        return
    out = df.select(F.col("value").cast("string").alias("value"))
    if batch_id is None:
        out.write.mode("append").option("compression", "gzip").text(topic.folder)  # a topic only grows
    else:
        # a retried trigger replaces the messages its failed attempt may have left
        out.write.mode("overwrite").option("compression", "gzip").text(f"{topic.folder}/batch={batch_id}")


def publish_batch(df: DataFrame, topic: Topic, batch_id: int | None = None) -> None:
    """Publish every row of a batch as one JSON message."""
    write_messages(df.select(json_value(df).alias("value")), topic, batch_id)


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Messages published to an offline topic folder, as text values."""
    return spark.read.text(topic.folder).select(F.col("value"))
