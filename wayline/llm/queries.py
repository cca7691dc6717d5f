"""The corpus jobs with their production settings, each over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.alignment import align_documents
from wayline.llm.decontamination import mark_benchmark_words
from wayline.llm.line_dedup import remove_repeated_lines
from wayline.llm.mixing import repetitions
from wayline.llm.near_duplicates import near_duplicate_classes
from wayline.llm.packing import pack_documents
from wayline.llm.phrases import best_phrases, mine_phrases
from wayline.llm.quality import judge_documents
from wayline.llm.repeats import remove_repeats
from wayline.llm.sharding import assign_shards
from wayline.llm.token_counts import count_tokens
from wayline.llm.token_files import token_index, write_token_files
from wayline.session import work_dir
from wayline.sources.tables import table_path


def vocabulary() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and return each one's place in the stream, from the files."""
    path = work_dir(spark, "token-files")
    write_token_files(_documents(spark, tables_dir), path, vocabulary())
    return token_index(spark, path)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_documents(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    return assign_shards(_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their 5-word shingles."""
    return near_duplicate_classes(_documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return remove_repeats(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(_documents(spark, tables_dir), vocabulary()).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in 13-word windows of benchmark items; a twentieth is too much."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = mark_benchmark_words(_documents(spark, tables_dir).select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over 2048."""
    return count_tokens(_documents(spark, tables_dir), vocabulary()).withColumn("over_limit", F.col("n_tokens") > 2048)


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of three lines or more that stand earlier in the corpus."""
    return remove_repeated_lines(_documents(spark, tables_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix of half as many words again, with sources weighted 5, 2 and 1 in turn."""
    mix = repetitions(_documents(spark, tables_dir), weights=(5, 2, 1), total=1.5, limit=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over each other in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to five words, among those that occur 100 times or more."""
    return best_phrases(mine_phrases(_documents(spark, tables_dir), min_count=100), 2000)
