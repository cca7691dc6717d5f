, p AS (
    SELECT m.senderName, m.kafkaPartition, m.kafkaOffset, unnest(m.odomData) AS j FROM sensor_messages m
), h AS (
    SELECT senderName, kafkaPartition, kafkaOffset,
           CASE WHEN json_valid(regexp_replace(j, ':\s*NaN', ':"NaN"', 'g'))
                 AND json_type(regexp_replace(j, ':\s*NaN', ':"NaN"', 'g')::JSON) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(regexp_replace(j, ':\s*NaN', ':"NaN"', 'g')::JSON,
                                                  '$.header.stamp.secs') AS BIGINT) END AS secs
    FROM p
)
SELECT senderName, make_timestamp((secs - (secs % 3600 + 3600) % 3600) * 1000000) AS hour, count(*) AS poses,
       count(DISTINCT (kafkaPartition, kafkaOffset)) AS messages
FROM h GROUP BY ALL
