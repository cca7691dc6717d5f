WITH u AS (
    SELECT DISTINCT ON (kafkaPartition, kafkaOffset) senderName, timestampKafkaIn, kafkaPartition, kafkaOffset,
           lower(trim(location)) AS room
    FROM sensor_messages
), g AS (
    SELECT senderName, room,
           (epoch_us(lead(timestampKafkaIn) OVER (PARTITION BY senderName ORDER BY timestampKafkaIn, kafkaPartition,
                                                  kafkaOffset)) - epoch_us(timestampKafkaIn)) / 1e6 AS gap
    FROM u
)
SELECT senderName, room, coalesce(sum(gap), 0.0) AS seconds, count(*) AS messages FROM g GROUP BY senderName, room
