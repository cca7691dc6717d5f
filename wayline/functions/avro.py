"""Bare Avro datums: values without header, schema or container, as producers put them on a topic.

Encoding uses column functions alone. Every value becomes hexadecimal text, lists are joined, and the whole turns into
bytes at the end, so the work is linear in the size of the value. Decoding walks over each value's bytes in Arrow batches.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

Reader = Callable[[bytes, int], tuple[object, int]]
LONGEST_NUMBER = 10


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _byte(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def _number(value: Column) -> Column:
    """Zigzag form in groups of seven bits, the lowest first; all groups but the last have the upper bit set."""
    def groups(z: Column) -> Column:
        rest = lambda shift: F.call_function("shiftrightunsigned", z, shift)
        shifts = F.filter(F.sequence(F.lit(0), F.lit(63), F.lit(7)), lambda i: (i == 0) | (rest(i) != 0))
        last = F.element_at(shifts, -1)
        byte = lambda i: _byte(rest(i).bitwiseAND(F.lit(127)).bitwiseOR(F.when(i < last, 128).otherwise(0)))
        return F.when(z.between(0, 127), _byte(z)).otherwise(F.array_join(F.transform(shifts, byte), ""))

    return _bound(value.cast("long"), lambda v: _bound(F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63)), groups))


def _hex(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType | T.BinaryType):
        return F.concat(_number(F.octet_length(value)), F.hex(value.cast("binary")))
    if isinstance(kind, T.IntegerType | T.LongType):
        return F.when(value.isNotNull(), _number(value))
    if isinstance(kind, T.BooleanType):
        return F.when(value, "01").when(~value, "00")
    if isinstance(kind, T.StructType):
        return F.concat(*(_hex(value[f.name], f.dataType) for f in kind.fields))
    if isinstance(kind, T.ArrayType):
        items = F.transform(value, lambda x: _hex(x, kind.elementType))
    elif isinstance(kind, T.MapType):
        items = F.transform(F.map_entries(value), lambda e: F.concat(_hex(e["key"], kind.keyType), _hex(e["value"], kind.valueType)))
    else:
        raise TypeError(f"no Avro form for {kind.simpleString()}")
    # one block with its length, then an empty one; an item without a form leaves the whole without one
    block = lambda x: F.when(F.size(x) == 0, "00").when(~F.exists(x, lambda i: i.isNull()), F.concat(_number(F.size(x)), F.array_join(x, ""), F.lit("00")))
    return _bound(items, block)


def to_avro(value: Column, kind: T.DataType) -> Column:
    """The value as one datum; NULL if it, or anything in it, is NULL, as no field is a union."""
    return F.unhex(_hex(value, kind))


def _read_number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        if byte < 128:
            if value >> 64:
                raise ValueError("a number of more than 64 bits")
            return (value >> 1) ^ -(value & 1), at
        shift += 7
        if shift >= 7 * LONGEST_NUMBER:
            raise ValueError("a number of more than 64 bits")


def _read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = _read_number(data, at)
    if not 0 <= size <= len(data) - at:
        raise ValueError("text beyond the end")
    return data[at : at + size], at + size


def _read_items(data: bytes, at: int, item: Reader) -> tuple[list, int]:
    """Blocks of items up to an empty one; a negative count is followed by the block's size in bytes."""
    out = []
    while True:
        count, at = _read_number(data, at)
        if not count:
            return out, at
        if count < 0:
            count, (_, at) = -count, _read_number(data, at)
        for _ in range(count):
            value, at = item(data, at)
            out.append(value)


def reader(kind: T.DataType) -> Reader:
    """A function that reads one value of a type at a place in the data, and returns it with the place after it.

    It raises an IndexError or ValueError where the data are no such value.
    """
    if isinstance(kind, T.StringType):
        def text(data: bytes, at: int) -> tuple[str, int]:
            value, at = _read_bytes(data, at)
            return value.decode(), at
        return text
    if isinstance(kind, T.BinaryType):
        return _read_bytes
    if isinstance(kind, T.IntegerType | T.LongType):
        bits = 31 if isinstance(kind, T.IntegerType) else 63

        def number(data: bytes, at: int) -> tuple[int, int]:
            value, at = _read_number(data, at)
            if not -(1 << bits) <= value < 1 << bits:
                raise ValueError("a number too large for its type")
            return value, at
        return number
    if isinstance(kind, T.DoubleType):
        return lambda data, at: (struct.unpack_from("<d", data, at)[0], at + 8)
    if isinstance(kind, T.BooleanType):
        return lambda data, at: (bool(data[at]), at + 1)
    if isinstance(kind, T.ArrayType):
        element = reader(kind.elementType)
        return lambda data, at: _read_items(data, at, element)
    if isinstance(kind, T.MapType):
        entry = reader(T.StructType([T.StructField("key", kind.keyType), T.StructField("value", kind.valueType)]))

        def entries(data: bytes, at: int) -> tuple[dict, int]:
            found, at = _read_items(data, at, entry)
            return {e["key"]: e["value"] for e in found}, at
        return entries
    if isinstance(kind, T.StructType):
        fields = [(f.name, reader(f.dataType)) for f in kind.fields]

        def record(data: bytes, at: int) -> tuple[dict, int]:
            out = {}
            for name, read in fields:
                out[name], at = read(data, at)
            return out, at
        return record
    raise TypeError(f"no Avro form for {kind.simpleString()}")


def with_datum(df: DataFrame, value: str, kind: T.StructType, name: str) -> DataFrame:
    """Add ``name``: the record in the binary column ``value``.

    It is NULL unless the value is exactly one datum of that schema: a cut-off one, one with bytes after it, text that is not
    UTF-8 and a NULL value all give NULL. Works on a stream as on a table.
    """
    target = to_arrow_type(kind)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader(kind)

        def datum(data: bytes | None) -> dict | None:
            try:
                found, end = read(data or b"", 0)
            except (IndexError, ValueError, struct.error):
                return None
            return found if end == len(data) else None

        for batch in batches:
            found = [datum(v) for v in batch.column(value).to_pylist()]
            rows = [None if r is None else {k: list(v.items()) if isinstance(v, dict) else v for k, v in r.items()} for r in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, target)], [*batch.schema.names, name])

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(name, kind)]))
