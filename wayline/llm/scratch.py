"""Intermediate tables on the cluster's shared storage."""

from pyspark.sql import DataFrame

from wayline.session import work_dir


def written(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """The same rows as a Parquet table in a new folder of the shared work folder.

    It cuts the lineage: what follows reads the table, also after executors are lost.
    With ``rows_a_file``, no file has more rows.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_a_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
