"""Spark event logs: job start and end events, processing time per job and per application log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.json import with_parsed

# The fields of a listener event this module reads; other fields are ignored.
EVENT_JSON = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("Job ID", T.LongType()),
    T.StructField("Submission Time", T.LongType()),
    T.StructField("Completion Time", T.LongType()),
    T.StructField("Job Result", T.StructType([T.StructField("Result", T.StringType())])),
    T.StructField("Properties", T.StructType([T.StructField("spark.job.description", T.StringType())])),
    T.StructField("Task Info", T.StructType([T.StructField("Executor ID", T.StringType())])),
])

JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
TASK_END = "SparkListenerTaskEnd"
JOB_EVENT_PREFIX = "SparkListenerJob"
# The serving table's time column holds this fixed instant for every event-log row: 2010-01-01T00:00:00Z.
EVENT_LOG_EPOCH_SECONDS = 1262304000


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse event-log lines (``log_name``, ``line_number``, ``line``); lines that are not JSON objects,
    such as a cut-off last line, are dropped."""
    return (with_parsed(lines.select("log_name", "line_number", "line"), "line", EVENT_JSON, "e")
            .where(F.col("e").isNotNull() & F.col("e.Event").isNotNull())
            .select("log_name", "line_number",
                    F.col("e.Event").alias("event"),
                    F.col("e.`Job ID`").alias("jobId"),
                    F.col("e.`Submission Time`").alias("submissionTime"),
                    F.col("e.`Completion Time`").alias("completionTime"),
                    F.col("e.`Job Result`.Result").alias("result"),
                    F.col("e.Properties.`spark.job.description`").alias("workload"),
                    F.col("e.`Task Info`.`Executor ID`").alias("executor")))


def job_log_rows(lines: DataFrame) -> DataFrame:
    """Job start and end events as the serving tier's event-log table, with its fixed ``__time``."""
    events = parse_events(lines).where(F.col("event").startswith(JOB_EVENT_PREFIX))
    return events.select("log_name", "line_number", "event", "jobId", "submissionTime", "completionTime", "result",
                         F.timestamp_seconds(F.lit(EVENT_LOG_EPOCH_SECONDS)).alias("__time"))


def jobs(lines: DataFrame) -> DataFrame:
    """One row per (log, job) with a start or an end: earliest submission, latest completion and the result
    of the latest end, with the workload that the first start names. Repeated lines change nothing, since every
    aggregate ignores repeats."""
    events = parse_events(lines).where(F.col("event").isin(JOB_START, JOB_END) & F.col("jobId").isNotNull())
    is_start = F.col("event") == JOB_START
    is_end = F.col("event") == JOB_END
    return events.groupBy("log_name", "jobId").agg(
        F.min(F.when(is_start, F.col("submissionTime"))).alias("submittedMs"),
        F.max(F.when(is_end, F.col("completionTime"))).alias("completedMs"),
        F.max(is_start.cast("int")).alias("hasStart"),
        F.max(is_end.cast("int")).alias("hasEnd"),
        F.max_by(F.col("result"), F.when(is_end, F.struct(F.coalesce("completionTime", F.lit(-1 << 62)),
                                                          F.col("line_number")))).alias("result"),
        F.min_by(F.col("workload"), F.when(is_start, F.col("line_number"))).alias("workload"),
    )


def job_durations(lines: DataFrame) -> DataFrame:
    """Submission, completion and milliseconds taken per job; NULL where a start or end is missing."""
    j = jobs(lines)
    return j.select("log_name", "jobId",
                    F.timestamp_millis("submittedMs").alias("submitted"),
                    F.timestamp_millis("completedMs").alias("completed"),
                    (F.col("completedMs") - F.col("submittedMs")).alias("millis"),
                    "result")


def job_duration_summary(lines: DataFrame) -> DataFrame:
    """Per application log: jobs started, finished and failed, and mean and longest time of finished jobs."""
    j = jobs(lines).withColumn("finished", (F.col("hasStart") == 1) & (F.col("hasEnd") == 1))
    millis = F.when(F.col("finished"), F.col("completedMs") - F.col("submittedMs"))
    return j.groupBy("log_name").agg(
        F.count(F.when(F.col("hasStart") == 1, 1)).alias("jobs"),
        F.count(F.when(F.col("finished"), 1)).alias("finished"),
        F.count(F.when((F.col("hasEnd") == 1) & (F.col("result") == "JobFailed"), 1)).alias("failed"),
        F.avg(millis).alias("avgMillis"),
        F.max(millis).alias("maxMillis"),
    )


def scaling_report(lines: DataFrame) -> DataFrame:
    """Per workload and number of executors: finished jobs, their mean and longest time, and the speed-up.

    The executors of a log are those that ended a task in it. The speed-up is the workload's mean time with the fewest
    executors divided by the mean time here; NULL if that is 0.
    """
    finished = jobs(lines).where(F.col("submittedMs").isNotNull() & F.col("completedMs").isNotNull())
    executors = parse_events(lines).where(F.col("event") == TASK_END).groupBy("log_name").agg(F.count_distinct("executor").alias("executors"))
    millis = F.col("completedMs") - F.col("submittedMs")
    report = finished.join(executors, "log_name", "left").groupBy("workload", F.coalesce("executors", F.lit(0)).alias("executors")).agg(
        F.count(F.lit(1)).alias("jobs"), F.avg(millis).alias("avgMillis"), F.max(millis).alias("maxMillis"))
    fewest = F.first("avgMillis").over(Window.partitionBy("workload").orderBy("executors"))
    return report.withColumn("speedUp", F.try_divide(fewest, F.col("avgMillis")))


def processing_time_trend(lines: DataFrame) -> DataFrame:
    """Per log and workload: finished jobs, and by how many milliseconds a minute their processing time grows.

    The growth is the slope of the least-squares line of processing time over submission time; NULL if all jobs were submitted
    at once. The sums are exact decimals, moved to the first submission before they become doubles, so a log's slope does
    not depend on when it ran.
    """
    finished = jobs(lines).where(F.col("submittedMs").isNotNull() & F.col("completedMs").isNotNull())
    x, y = F.col("submittedMs").cast("decimal(18,0)"), (F.col("completedMs") - F.col("submittedMs")).cast("decimal(18,0)")
    sums = finished.groupBy("log_name", "workload").agg(
        F.count("*").alias("jobs"), F.min(x).alias("start"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    n, start, whole = F.col("jobs"), F.col("start"), lambda c: c.cast("decimal(38,0)")
    later = whole(F.col("x") - n * start)
    squares = whole(F.col("xx") - whole(start * whole(F.col("x") + later)))
    products = whole(F.col("xy") - whole(start * F.col("y")))
    double = lambda c: c.cast("double")
    spread = double(n) * double(squares) - double(later) * double(later)
    growth = (double(n) * double(products) - double(later) * double(F.col("y"))) / F.nullif(spread, F.lit(0.0))
    return sums.select("log_name", "workload", "jobs", (growth * 60_000).alias("growth"))
