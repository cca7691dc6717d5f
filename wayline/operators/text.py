"""Text-topic operators: words of each line and word counts per exact broker timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.text import split_words


def words(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per token of each record's UTF-8 line: ``position`` (0-based), ``word`` and the record time.

    A value that is not valid UTF-8 gives no token rather than words with broken characters.
    """
    line = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))
    return (records.select(*keep, "timestamp", F.posexplode(split_words(line)).alias("position", "word"))
            .select(*keep, F.col("position").cast("int").alias("position"), "word", "timestamp"))


def word_count(records: DataFrame) -> DataFrame:
    """Tokens per (word, exact record timestamp); case, punctuation and the empty token are distinct words."""
    return (words(records, keep=()).groupBy(F.col("word").alias("value"), "timestamp")
            .agg(F.count(F.lit(1)).alias("count")))
