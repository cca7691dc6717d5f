SELECT timestampKafkaIn, kafkaPartition, kafkaOffset, senderName, location, findTimestamp, odomData, wifiData
FROM sensor_messages
