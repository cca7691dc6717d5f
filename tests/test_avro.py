"""Avro payloads: round trip with a plain reader, damaged values, and a topic that is ingested across a restart.

All messages are made up for the test.
"""

import io
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.avro import to_avro, with_datum
from wayline.plans.jobs import ingest_avro_topic
from wayline.plans.layout import Layout
from wayline.schemas import MESSAGE_JSON
from wayline.sources.topics import encode_messages_avro, write_records

MESSAGES = [
    ("rover-1", " Room-A ", "1740787200", ["{}", "", "é" * 70, "x" * 9000], {"aa:bb": -40, "ç": 0, "": 2**31 - 1, "z": -(2**31), "q": 63, "r": 64, "s": -65}),
    ("", "b", "NaN", [], {}), ("日本", "", "", ["a"] * 130, {f"{i:x}": -i for i in range(300)}),
]
COLUMNS = ["senderName", "location", "findTimestamp", "odomData", "wifiData"]


def as_text(message):
    return repr([*message[:4], sorted(message[4].items())])  # the order of map entries is free


def read_long(f):
    shift = value = 0
    while True:
        b = f.read(1)[0]
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (value >> 1) ^ -(value & 1)


def read_message(data):
    """The record straight from the format's description, apart from the library's reader."""
    f = io.BytesIO(data)
    text = lambda: f.read(read_long(f)).decode()

    def blocks(item):
        out = []
        while n := read_long(f):
            if n < 0:
                n = -n
                read_long(f)
            out += [item() for _ in range(n)]
        return out

    found = (text(), text(), text(), blocks(text), dict(blocks(lambda: (text(), read_long(f)))))
    assert f.read() == b""
    return found


def payloads(spark, rows):
    messages = spark.createDataFrame([(datetime(2025, 3, 1), *m) for m in rows], T.StructType([T.StructField("timestampKafkaIn", T.TimestampType()), *MESSAGE_JSON.fields]))
    return encode_messages_avro(messages)


def test_a_plain_reader_gives_back_every_message(spark):
    odd = [("a", "b", "c", ["x", None], {}), ("a", "b", "c", [], {"x": None}), ("a", None, "c", [], {})]
    found = [read_message(bytes(r.value)) for r in payloads(spark, [*MESSAGES, MESSAGES[0], *odd]).collect()]
    assert sorted(map(as_text, found)) == sorted(map(as_text, [*MESSAGES, MESSAGES[0]]))


def test_values_decode_only_as_exactly_one_record(spark):
    good = bytes(payloads(spark, MESSAGES[:1]).first().value)
    two_blocks = bytes([2]) + b"a" + bytes([0, 0]) + bytes([1, 4, 2]) + b"x" + bytes([2, 2]) + b"y" + bytes([0, 0])  # one of them with its size
    values = [good, two_blocks, *(good[:k] for k in (0, 1, 20, len(good) - 1)), good + b"\0", b"\x02\xff" + bytes(4), b"\x01", b"\xff" * 12, None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value binary")
    found = {r.n: r.m for r in with_datum(table, "value", MESSAGE_JSON, "m").collect()}
    assert tuple(found[0]) == MESSAGES[0] and found[1].odomData == ["x", "y"]
    assert [found[i] for i in range(2, len(values))] == [None] * (len(values) - 2)


def test_other_types_come_back(spark):
    kind = T.StructType([T.StructField("n", T.LongType()), T.StructField("b", T.BooleanType()), T.StructField("x", T.BinaryType())])
    rows = [(n, n > 0, b"\0\xff") for n in (0, -1, 2**62, -(2**63), 2**63 - 1)]
    value = spark.createDataFrame(rows, kind).select(to_avro(F.struct("n", "b", "x"), kind).alias("value"))
    assert Counter(tuple(r.m) for r in with_datum(value, "value", kind, "m").collect()) == Counter(rows)


def test_ingest_goes_on_after_a_restart_and_sets_damaged_records_aside(spark, tmp_path):
    layout = Layout(str(tmp_path))
    values = [bytes(r.value) for r in payloads(spark, MESSAGES * 4).collect()]
    records = spark.createDataFrame([(3, i, datetime(2025, 3, 1), v[: len(v) - (i % 5 == 0)]) for i, v in enumerate(values)],
                                    "partition int, offset long, timestamp timestamp, value binary")
    sent = []
    for part in (F.col("offset") < 6, F.col("offset") >= 6, None):
        if part is not None:
            write_records(records.where(part), layout.topic("sensor"))
            sent += [r.offset for r in records.where(part).collect()]
        archive = ingest_avro_topic(spark, layout).collect()
        assert sorted(r.kafkaOffset for r in archive) == sorted(i for i in sent if i % 5)
        aside = spark.read.parquet(layout.view("quarantine")).collect()
        assert sorted((r.partition, r.offset, bytes(r.value)[:1] != b"") for r in aside) == [(3, i, True) for i in sorted(sent) if i % 5 == 0]
    assert {as_text([r[c] for c in COLUMNS]) for r in archive} == set(map(as_text, MESSAGES))
