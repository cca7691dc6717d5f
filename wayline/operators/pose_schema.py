"""Do the archived poses have the fields, and the types, of a sample pose document?"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.json import parse_each

SAMPLE_POSE = """{"header": {"seq": 1, "stamp": {"secs": 1740787200, "nsecs": 0}, "frame_id": "map"},
 "pose": {"position": {"x": 0.0, "y": 0.0, "z": 0.0}, "orientation": {"x": 0.0, "y": 0.0, "z": 0.0, "w": 1.0}}}"""

# What the JSON parser calls values of each type. Whole numbers beyond 64 bits are decimals without a fraction.
INTEGER = r"BIGINT|DECIMAL\((19|[23][0-9]),0\)"
TYPES = {"integer": f"^({INTEGER})$", "number": r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$", "text": "^STRING$"}


def sample_fields(sample: str) -> dict[tuple[str, ...], str]:
    """Path and type of every innermost field of a sample document."""
    def walk(value, path):
        if isinstance(value, dict):
            return {k: v for name, inner in value.items() for k, v in walk(inner, (*path, name)).items()}
        for kind, classes in (("text", str), ("integer", int), ("number", float)):
            if isinstance(value, classes) and not isinstance(value, bool):
                return {path: kind}
        raise ValueError(f"{'.'.join(path)} is neither text nor a number")

    return walk(json.loads(sample), ())


def _values_schema(paths: list[tuple[str, ...]]) -> T.StructType:
    """The documents' schema with every innermost field as it stands."""
    names = dict.fromkeys(p[0] for p in paths)
    inner = {n: [p[1:] for p in paths if p[0] == n and len(p) > 1] for n in names}
    return T.StructType([T.StructField(n, _values_schema(inner[n]) if inner[n] else T.VariantType()) for n in names])


def pose_schema_report(messages: DataFrame, sample: str = SAMPLE_POSE) -> DataFrame:
    """field, type, filled, missing, wrongType and unreadable: how many poses have each field of the sample.

    ``unreadable`` poses are not exactly one JSON object. A field is missing if it or a parent is absent or null. An
    integer has no fraction or exponent, and is a number too, as is NaN. All poses are counted in one pass.
    """
    fields = sample_fields(sample)
    poses = messages.select(F.explode(parse_each(F.col("odomData"), _values_schema(list(fields)))).alias("p"))

    def kind_of(path: tuple[str, ...]) -> Column:
        value = F.col("p")
        for name in path:
            value = value[name]
        return F.schema_of_variant(value)

    kinds = poses.select(F.col("p").isNull().alias("unreadable"), *(kind_of(p).alias(f"k{i}") for i, p in enumerate(fields)))
    counts = [F.count_if("unreadable").alias("unreadable"), F.count(F.lit(1)).alias("poses")]
    for i, kind in enumerate(fields.values()):
        found = F.coalesce(F.col(f"k{i}"), F.lit("VOID"))
        counts += [F.count_if(found.rlike(TYPES[kind])).alias(f"filled{i}"), F.count_if(~F.col("unreadable") & (found == "VOID")).alias(f"missing{i}")]
    rows = [F.struct(F.lit(".".join(path)).alias("field"), F.lit(kind).alias("type"), F.col(f"filled{i}").alias("filled"), F.col(f"missing{i}").alias("missing"),
                     (F.col("poses") - F.col("unreadable") - F.col(f"filled{i}") - F.col(f"missing{i}")).alias("wrongType"), F.col("unreadable"))
            for i, (path, kind) in enumerate(fields.items())]
    return kinds.agg(*counts).select(F.inline(F.array(*rows)))
