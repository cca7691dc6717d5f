WITH u AS (
    SELECT DISTINCT ON (kafkaPartition, kafkaOffset) senderName, timestampKafkaIn, kafkaPartition, kafkaOffset,
           lower(trim(location)) AS toRoom
    FROM sensor_messages
), m AS (
    SELECT *, lag(toRoom) OVER (PARTITION BY senderName ORDER BY timestampKafkaIn, kafkaPartition, kafkaOffset) AS fromRoom
    FROM u
)
SELECT senderName, timestampKafkaIn AS changedAt, fromRoom, toRoom, kafkaPartition, kafkaOffset
FROM m WHERE fromRoom <> toRoom
