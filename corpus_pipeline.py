"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the stage before it kept, as a table, and returns documents with the same columns;
the last returns the packed pieces. ``run`` writes each stage's result to shared storage before the next one reads it.

All stages take odd rows. Rows with equal ids are one document and go together, except that passages of lines and benchmark
words are judged row by row. A document without an id is never dropped by id. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.decontamination import mark_benchmark_words
from wayline.llm.line_dedup import remove_repeated_lines
from wayline.llm.near_duplicates import near_duplicate_classes
from wayline.llm.packing import pack_documents
from wayline.llm.quality import judge_documents
from wayline.llm.queries import contaminated, vocabulary
from wayline.llm.scratch import written
from wayline.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ids are listed; only few are."""
    gone = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == F.col("rejected_id"), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are noise to their language's model.

    Null and empty texts are too short. Copies of a text in one language share one verdict.
    """
    return _without(docs, judge_documents(docs).where(~F.col("kept")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three lines or more that stand earlier in the corpus; documents left without a word go.

    Null and empty texts have no lines to lose and stay. Of equal documents the first keeps its lines.
    """
    cut = remove_repeated_lines(docs)
    return cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Null and empty texts are in no group and stay."""
    return _without(docs, near_duplicate_classes(docs).where(F.col("doc_id") != F.col("component_id")))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more of the words stand in benchmark items. Null and empty texts stay."""
    marked = mark_benchmark_words(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return marked.where(~contaminated()).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens. A null or empty text is one token, its end."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
