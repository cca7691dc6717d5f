WITH r AS (
    SELECT senderName, location, timestampKafkaIn,
           time_bucket(INTERVAL 1 HOUR, timezone('UTC', timestampKafkaIn)) AS hour,
           list_sum(map_values(wifiData))::DOUBLE / nullif(len(map_values(wifiData)), 0) AS wifiAvg
    FROM sensor_messages
)
SELECT senderName, location, hour, max(timestampKafkaIn) AS lastSeen, max(wifiAvg) AS maxWifi,
       min(wifiAvg) AS minWifi, avg(wifiAvg) AS avgWifi, count(wifiAvg) AS readings
FROM r GROUP BY senderName, location, hour
