"""Further questions about the fleet, answered from the landed messages.

* Pose rate per device-time hour: how many poses each robot produced, to size triggers and spot gaps.
* Room fingerprints: per room (normalised label) and access point, how often it is heard and how strongly.
* Dwell time per room: how long each robot stayed in each room, by broker time.
* Room transitions: when each robot moved from one room to another.
* Fleet activity: how many messages each robot sent lately, to see which are silent.
* Coverage map: how many access points are heard, and how strongly, in each square of the floor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.clock import epoch_hour, look_back
from wayline.functions.pose import parse_poses, valid_point
from wayline.operators.ordered import gaps_to_next, previous_values
from wayline.operators.poses import parsed_poses
from wayline.operators.rooms import room_label, scan_entries

MESSAGE = ["kafkaPartition", "kafkaOffset"]
# Signal of an access point that is really heard, in dBm; other values are sentinels.
WEAKEST, STRONGEST = -90, -30


def pose_rate_per_hour(messages: DataFrame) -> DataFrame:
    """Poses per robot and device-time hour (UTC), with how many distinct messages carried them.

    Poses without a device time are counted under a NULL hour.
    """
    poses = parsed_poses(messages, ["senderName", "kafkaPartition", "kafkaOffset"])
    secs = F.col("p.header.stamp.secs")
    hour = epoch_hour(secs)
    return (poses.select("senderName", hour.alias("hour"), F.struct("kafkaPartition", "kafkaOffset").alias("m"))
            .groupBy("senderName", "hour")
            .agg(F.count(F.lit(1)).alias("poses"), F.count_distinct("m").alias("messages")))


def room_fingerprints(messages: DataFrame) -> DataFrame:
    """Per room label (trimmed, lower case) and access point: messages hearing it, share of the room's
    messages that hear it, and the mean, minimum and maximum signal (sentinel values left out)."""
    labelled = messages.withColumn("room", room_label("location"))
    per_room = labelled.groupBy("room").agg(F.count(F.lit(1)).alias("roomMessages"))
    heard = (scan_entries(labelled, ["room"]).groupBy("room", "ap")
             .agg(F.count(F.lit(1)).alias("heard"), F.avg("signal").alias("meanSignal"),
                  F.min("signal").alias("minSignal"), F.max("signal").alias("maxSignal")))
    return (heard.join(per_room, on="room", how="inner")
            .select("room", "ap", "heard", (F.col("heard") / F.col("roomMessages")).alias("share"),
                    "meanSignal", "minSignal", "maxSignal"))


def dwell_time_per_room(messages: DataFrame) -> DataFrame:
    """Per robot and room label: the broker time from each message to the robot's next message, summed in
    the room of the earlier message (seconds), and the number of messages. A robot's last message adds no
    time. Copies landed twice are counted once (one message per broker position)."""
    unique = messages.dropDuplicates(["kafkaPartition", "kafkaOffset"]).select(
        "senderName", "timestampKafkaIn", "kafkaPartition", "kafkaOffset", room_label("location").alias("room"))
    timed = gaps_to_next(unique, ["senderName"], ["timestampKafkaIn", "kafkaPartition", "kafkaOffset"],
                         "timestampKafkaIn", "gap")
    return timed.groupBy("senderName", "room").agg(
        F.coalesce(F.sum("gap"), F.lit(0.0)).alias("seconds"), F.count(F.lit(1)).alias("messages"))


def room_transitions(messages: DataFrame) -> DataFrame:
    """Each change of room label (trimmed, lower case) between consecutive messages of a robot, with its time.

    A robot's first message is no change. Copies landed twice are counted once.
    """
    unique = messages.select("senderName", "timestampKafkaIn", *MESSAGE, room_label("location").alias("toRoom")
                             ).dropDuplicates(MESSAGE)
    moves = previous_values(unique, ["senderName"], ["timestampKafkaIn", *MESSAGE], "toRoom", "fromRoom")
    return moves.where(F.col("fromRoom") != F.col("toRoom")).select(
        "senderName", F.col("timestampKafkaIn").alias("changedAt"), "fromRoom", "toRoom", *MESSAGE)


def fleet_activity(messages: DataFrame, as_of: Column, n: int = 1) -> DataFrame:
    """Each robot's latest message, and its messages since ``n`` minutes, hours, days and months before ``as_of``.

    Robots without a recent message have zeros. Messages after ``as_of`` count. Copies landed twice are counted once.
    """
    unique = messages.select("senderName", "timestampKafkaIn", *MESSAGE).dropDuplicates(MESSAGE)
    since = lambda unit: F.count_if(F.col("timestampKafkaIn") >= look_back(as_of, n, unit))
    return unique.groupBy("senderName").agg(
        F.max("timestampKafkaIn").alias("lastSeen"), since("minutes").alias("lastMinutes"),
        since("hours").alias("lastHours"), since("days").alias("lastDays"), since("months").alias("lastMonths"))


def wifi_coverage_map(messages: DataFrame, metres: int = 5) -> DataFrame:
    """Per square of the floor: messages sent there, access points heard per message, and the mean strongest signal.

    A message's place is its last usable pose by device time; messages without one are left out. Place and signal are
    taken from each message by itself, so only narrow rows are shuffled.
    """
    points = F.transform(parse_poses("odomData"), lambda p: F.struct(
        p["header"]["stamp"]["secs"].alias("secs"), p["header"]["stamp"]["nsecs"].alias("nanos"),
        *[p["pose"]["position"][c].alias(c) for c in "xyz"]))
    usable = F.filter(points, lambda p: valid_point(p["secs"], p["nanos"], p["x"], p["y"], p["z"]))
    heard = F.filter(F.map_values("wifiData"), lambda v: v.between(WEAKEST, STRONGEST))
    placed = messages.select(*MESSAGE, F.explode(F.array(F.array_max(usable))).alias("at"),
                             F.coalesce(F.size(heard), F.lit(0)).alias("heard"), F.array_max(heard).alias("best"))
    cell = lambda c: (F.floor(F.col(f"at.{c}") / metres) * metres).cast("double").alias(c)
    return (placed.where(F.col("at").isNotNull()).select(*MESSAGE, cell("x"), cell("y"), "heard", "best")
            .dropDuplicates(MESSAGE).groupBy("x", "y")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("heard").alias("accessPoints"), F.avg("best").alias("strongest")))
