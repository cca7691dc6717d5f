, device AS (
    SELECT *, epoch_us(timestampKafkaIn) AS arrival,
           CASE WHEN regexp_full_match(findTimestamp, '[0-9]{10}') THEN findTimestamp::BIGINT * 1000000
                WHEN regexp_full_match(findTimestamp, '[0-9]{13}') THEN findTimestamp::BIGINT * 1000 END AS device
    FROM stamped WHERE secs IS NOT NULL AND nanoSecs IS NOT NULL
), behind AS (
    SELECT *, floor(CASE WHEN abs(device - arrival) <= 86400000000 THEN device ELSE arrival END / 1000000)::BIGINT
              - max(secs) OVER (PARTITION BY kafkaPartition, kafkaOffset) AS behind
    FROM device
)
SELECT kafkaPartition, kafkaOffset, index::INTEGER AS index, senderName,
       CASE WHEN abs(behind) > 86400 THEN secs + behind ELSE secs END AS secs, nanoSecs, abs(behind) > 86400 AS repaired
FROM behind
