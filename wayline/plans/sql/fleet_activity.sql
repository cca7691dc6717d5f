WITH u AS (
    SELECT DISTINCT ON (kafkaPartition, kafkaOffset) senderName, timestampKafkaIn AS t FROM sensor_messages
)
SELECT senderName, max(t) AS lastSeen,
       count(*) FILTER (t >= TIMESTAMPTZ '2025-03-28 23:59:00+00') AS lastMinutes,
       count(*) FILTER (t >= TIMESTAMPTZ '2025-03-28 23:00:00+00') AS lastHours,
       count(*) FILTER (t >= TIMESTAMPTZ '2025-03-28 00:00:00+00') AS lastDays,
       count(*) FILTER (t >= TIMESTAMPTZ '2025-02-28 00:00:00+00') AS lastMonths
FROM u GROUP BY senderName
