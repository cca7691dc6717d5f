"""Text-topic jobs."""

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import text
from wayline.sources.tables import read_table

LINES = "text_lines"


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line, with its position and the record's coordinates."""
    return text.words(read_table(spark, tables_dir, LINES))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per word and exact record timestamp over the whole topic."""
    return text.word_count(read_table(spark, tables_dir, LINES))
