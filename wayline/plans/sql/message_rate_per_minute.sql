SELECT senderName, time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestampKafkaIn)) AS minute, count(*) AS messages,
       sum(len(odomData)) AS poses
FROM sensor_messages GROUP BY ALL
