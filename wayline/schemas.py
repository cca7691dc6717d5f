"""Schemas of messages, poses, archives, views and feeds."""

from pyspark.sql import types as T

# One pose, as each element of a message's odomData arrives (JSON text).
POSE_JSON = T.StructType([
    T.StructField("header", T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("stamp", T.StructType([
            T.StructField("secs", T.LongType()),
            T.StructField("nsecs", T.LongType()),
        ])),
        T.StructField("frame_id", T.StringType()),
    ])),
    T.StructField("pose", T.StructType([
        T.StructField("position", T.StructType([T.StructField(c, T.DoubleType()) for c in "xyz"])),
        T.StructField("orientation", T.StructType([T.StructField(c, T.DoubleType()) for c in "xyzw"])),
    ])),
])

# The payload of one sensor message as JSON.
MESSAGE_JSON = T.StructType([
    T.StructField("senderName", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("findTimestamp", T.StringType()),
    T.StructField("odomData", T.ArrayType(T.StringType())),
    T.StructField("wifiData", T.MapType(T.StringType(), T.IntegerType())),
])

# The same payload with every field as it stands, to check its type before use.
MESSAGE_VALUES = T.StructType([T.StructField(f.name, T.VariantType()) for f in MESSAGE_JSON.fields])

# Landed sensor messages with their broker coordinates.
SENSOR_MESSAGE = T.StructType([
    T.StructField("timestampKafkaIn", T.TimestampType()),
    T.StructField("kafkaPartition", T.IntegerType()),
    T.StructField("kafkaOffset", T.LongType()),
    T.StructField("senderName", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("findTimestamp", T.StringType()),
    T.StructField("odomData", T.ArrayType(T.StringType())),
    T.StructField("wifiData", T.MapType(T.StringType(), T.IntegerType())),
])

# Records of a broker topic as a consumer sees them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

POSE_COLUMNS = ["seq", "frame_id", "secs", "nanoSecs", "positionX", "positionY", "positionZ",
                "orientationX", "orientationY", "orientationZ", "orientationW"]

# JSON layout of the four serving views, field names as the feeds carry them.
VIEW_JSON = {
    "odomClean": T.StructType([
        T.StructField("timestampKafkaIn", T.StringType()),
        T.StructField("senderName", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("frame_id", T.StringType()),
        T.StructField("secs", T.LongType()),
        T.StructField("nanoSecs", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in
          ["positionX", "positionY", "positionZ", "orientationX", "orientationY", "orientationZ", "orientationW"]],
    ]),
    "odomDist": T.StructType([
        T.StructField("sendername", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]),
    "wifiData": T.StructType([
        T.StructField("timestampKafkaIn", T.StringType()),
        T.StructField("senderName", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("odomData", T.ArrayType(T.StringType())),
        T.StructField("timestampFind", T.StringType()),
        T.StructField("wifiAvg", T.DoubleType()),
    ]),
    "wifiStats": T.StructType([
        T.StructField("senderName", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("max(timestampKafkaIn)", T.StringType()),
        T.StructField("max(wifiAvg)", T.DoubleType()),
        T.StructField("min(wifiAvg)", T.DoubleType()),
        T.StructField("avg(wifiAvg)", T.DoubleType()),
        T.StructField("count(wifiAvg)", T.LongType()),
    ]),
}

# The field of each view that carries its serving time (__time).
VIEW_TIME_FIELD = {
    "odomClean": "timestampKafkaIn",
    "odomDist": "timestamp",
    "wifiData": "timestampKafkaIn",
    "wifiStats": "max(timestampKafkaIn)",
}

VIEWS = ("odomClean", "odomDist", "wifiData", "wifiStats")
