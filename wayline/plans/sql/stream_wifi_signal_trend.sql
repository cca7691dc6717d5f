SELECT * FROM (
WITH r AS (
    SELECT senderName, epoch_us(timestampKafkaIn) // 600000000 * 600000000 AS slot,
           list_sum(map_values(wifiData))::DOUBLE / nullif(len(map_values(wifiData)), 0) AS wifiAvg
    FROM sensor_messages
), w AS (SELECT make_timestamp(slot - k * 600000000) AS windowStart, senderName, wifiAvg FROM r, range(6) AS t(k))
SELECT windowStart, windowStart + INTERVAL 1 HOUR AS windowEnd, senderName, max(wifiAvg) AS maxWifi,
       min(wifiAvg) AS minWifi, avg(wifiAvg) AS avgWifi, count(wifiAvg) AS readings
FROM w GROUP BY windowStart, senderName
)
WHERE windowEnd <= (SELECT max(timestampKafkaIn) FROM sensor_messages) - INTERVAL 5 SECONDS
