WITH r AS (
    SELECT senderName, location,
           make_timestamp((epoch_us(timestampKafkaIn) // 10000000) * 10000000) AS windowStart,
           list_sum(map_values(wifiData))::DOUBLE / nullif(len(map_values(wifiData)), 0) AS wifiAvg
    FROM sensor_messages
), w AS (
    SELECT make_timestamp(epoch_us(max(timestampKafkaIn)) - 5000000) AS mark FROM sensor_messages
)
SELECT windowStart, windowStart + INTERVAL 10 SECOND AS windowEnd, senderName, location, max(wifiAvg) AS maxWifi,
       min(wifiAvg) AS minWifi, avg(wifiAvg) AS avgWifi, count(wifiAvg) AS readings
FROM r, w WHERE windowStart + INTERVAL 10 SECOND <= w.mark
GROUP BY windowStart, senderName, location
