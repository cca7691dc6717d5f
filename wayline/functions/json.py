"""JSON parsing that never mistakes a cut-off document for a shorter valid one, and parses each document once.

``from_json`` returns partial results for truncated text and ignores what follows a complete object. Each text
is therefore parsed as the first of two elements of an array. The second carries the text's own hash and must come
back, which it does only if the text ends where its object ends. A field of the wrong type is NULL by itself.

Parsing happens inside ``transform`` over an array of texts, and the parsed structs reach the rows through
``explode``. Filters on the parsed fields then apply to the generated column; were the parse a plain
projection, the optimizer would push such filters below it and evaluate the parse once per field reference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "textHash"


def parse_each(texts: Column | str, schema: T.StructType, options: dict[str, str] | None = None) -> Column:
    """Parse every text of an array with ``schema``; an element that is not one complete JSON object becomes
    NULL, as does a field that does not fit its type."""
    texts = F.col(texts) if isinstance(texts, str) else texts
    opts = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE", **(options or {})}
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.LongType())]))
    parsed = F.transform(texts, lambda t: F.from_json(F.concat(F.lit("["), t, F.lit(f',{{"{END}":'), F.xxhash64(t).cast("string"), F.lit("}]")), marked, opts))
    is_object = lambda t: F.ltrim(t, F.lit(" \t\r\n")).startswith("{")
    whole = lambda z: (F.size(z["p"]) == 2) & (F.get(z["p"], F.lit(1))[END] == F.xxhash64(z["t"])) & is_object(z["t"])
    return F.transform(F.arrays_zip(texts.alias("t"), parsed.alias("p")),
                       lambda z: F.when(whole(z), F.get(z["p"], F.lit(0)).dropFields(END)))


def with_parsed(df: DataFrame, text: Column | str, schema: T.StructType, name: str,
                options: dict[str, str] | None = None) -> DataFrame:
    """Add ``name``: the text parsed with ``schema`` (NULL unless one complete JSON object).

    One row out per row in; the parse runs once per row whatever the later filters and projections.
    """
    text = F.col(text) if isinstance(text, str) else text
    return df.select("*", F.explode(parse_each(F.array(text), schema, options)).alias(name))
