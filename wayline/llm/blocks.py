"""Tables of blocks. A block is one row for a few megabytes of text, and has its own dictionary as a list.

What the whole corpus knows of a dictionary's entries comes back to each block by a join on the entries. An entry travels
once for each block, not once for each place in the texts, and no table of all entries is sent to every worker.

A block's row is large, so tasks hold few of them at a time, however many they work through.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.scratch import written

BLOCK_BYTES = 4 << 20
# Parquet files are written and read in batches of many rows, which do not reach over the end of a file.
BLOCKS_A_FILE = 4


def numbered_blocks(blocks: DataFrame, name: str) -> DataFrame:
    """The blocks with a number in ``block``, as a table."""
    return written(blocks.withColumn("block", F.monotonically_increasing_id()), name, BLOCKS_A_FILE)


def entries(blocks: DataFrame, *lists: str) -> DataFrame:
    """block, at and the values of some lists of equal length, one row for each entry."""
    return blocks.select("block", F.posexplode(F.arrays_zip(*lists)).alias("at", "entry")).select("block", "at", "entry.*")


def each_block(blocks: DataFrame, found: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``finish`` makes of each block and its entries in ``found`` (block, at and values), one block at a time."""
    found = found.toDF(*found.columns)  # entries come from the blocks, whose column of the same name is another one here
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema)


def numbered(rows: DataFrame, *order) -> DataFrame:
    """The rows with ``id``, from 0 without gaps in the given order. Each range of rows is numbered by itself."""
    ranges = written(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("size"))  # one row for each partition
    before = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return ranges.withColumn("within", within).join(before, "range").withColumn("id", F.col("before") + F.col("within")).drop("range", "before", "within")
