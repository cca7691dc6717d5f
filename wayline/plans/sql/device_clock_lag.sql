WITH r AS (
    SELECT senderName,
           (epoch_us(timestampKafkaIn) - CAST(findTimestamp AS BIGINT) * 1000000) / 1e6 AS lag
    FROM sensor_messages WHERE regexp_full_match(findTimestamp, '[0-9]{1,10}')
)
SELECT senderName, count(*) AS messages, min(lag) AS minLag, max(lag) AS maxLag, avg(lag) AS avgLag
FROM r GROUP BY senderName
