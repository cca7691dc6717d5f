"""Streaming word count behind a watermark: each (word, exact timestamp) count is published once, when the
watermark passes its timestamp; later rows for a closed group are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.operators.text import words
from wayline.sources.topics import Topic, publish_batch
from wayline.streaming.changelog import batches, write_batch


def word_counts(records: DataFrame, delay: str = "30 seconds") -> DataFrame:
    """Counts per word and exact record timestamp, with a watermark on the record timestamp."""
    # on the records, so that a line without words moves it too
    tokens = words(records.withWatermark("timestamp", delay), keep=())
    return tokens.groupBy(F.col("word").alias("value"), "timestamp").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(records: DataFrame, folder: str, checkpoint: str, topic: Topic | None = None,
                     delay: str = "30 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Append mode: every closed group is written once to ``folder`` and published as one JSON object."""
    def handle(df: DataFrame, batch_id: int) -> None:
        kept = write_batch(df, folder, batch_id)
        if topic is not None:
            publish_batch(kept, topic, batch_id)

    writer = (word_counts(records, delay).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(batches(handle)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
