SELECT max(timestampKafkaIn) AS lastSeen FROM sensor_messages
