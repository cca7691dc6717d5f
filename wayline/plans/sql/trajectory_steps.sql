SELECT senderName,
       row_number() OVER (PARTITION BY senderName ORDER BY secs, nanoSecs, seq NULLS FIRST, positionX, positionY,
                          positionZ, timestampKafkaIn) AS step,
       secs, nanoSecs, seq, positionX, positionY, positionZ, timestampKafkaIn
FROM kept
