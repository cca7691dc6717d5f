"""File formats for archives and views. Avro is Spark's external module; its implementation class works as
a format name whether or not the short name ``avro`` is registered, so ``avro`` is mapped to it."""

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def resolve(spark, fmt: str) -> str:
    """The name to hand to ``format()`` for ``fmt``."""
    return AVRO_CLASS if fmt == "avro" else fmt
