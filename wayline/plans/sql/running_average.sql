WITH r AS (
    SELECT timestampKafkaIn, senderName, kafkaPartition, kafkaOffset,
           epoch_ms(timestampKafkaIn) AS ms,
           list_sum(map_values(wifiData))::DOUBLE / nullif(len(map_values(wifiData)), 0) AS wifiAvg
    FROM sensor_messages
), s AS (
    SELECT *, sum(wifiAvg) OVER w AS runningSum, count(wifiAvg) OVER w AS runningCount
    FROM r WHERE wifiAvg IS NOT NULL
    WINDOW w AS (ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT timestampKafkaIn AS timestamp, senderName, kafkaPartition, kafkaOffset, wifiAvg, runningSum, runningCount,
       runningSum / runningCount AS runningAvg
FROM s
