"""Blocks are large rows: tasks must not gather many of them, however many there are."""

import pyarrow as pa
from pyspark.sql import functions as F

from wayline.llm.blocks import BLOCKS_A_FILE, entries, numbered_blocks, each_block


def test_few_blocks_are_held_at_a_time(spark):
    rows = spark.range(50).coalesce(1).select(F.array("id", F.lit(7)).alias("word"), F.array(F.lit(2), F.lit(3)).alias("n"))
    blocks = numbered_blocks(rows, "blocks")
    files = blocks.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 50 and max(r["count"] for r in files) <= BLOCKS_A_FILE

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        words = block.column("word").to_pylist()
        listed = pa.array([sorted(found.column("word").to_pylist())], pa.list_(pa.int64()))
        return pa.table({"blocks": [len(words)], "word": [words[0][0]], "found": listed})

    # the blocks of odd words have no entries
    found = entries(blocks, "word").join(blocks.where(F.col("word")[0] % 2 == 0).select("block"), "block")
    made = each_block(blocks.coalesce(1), found, finish, "blocks long, word long, found array<long>").collect()
    assert sorted((r.blocks, r.word, r.found) for r in made) == [(1, i, sorted([i, 7]) if i % 2 == 0 else []) for i in range(50)]
