, steps AS (
    SELECT senderName, timestampKafkaIn,
           sqrt(pow(positionX - lag(positionX) OVER w, 2) + pow(positionY - lag(positionY) OVER w, 2)
                + pow(positionZ - lag(positionZ) OVER w, 2)) AS d
    FROM kept
    WINDOW w AS (PARTITION BY senderName ORDER BY secs NULLS FIRST, nanoSecs NULLS FIRST, seq NULLS FIRST,
                 positionX, positionY, positionZ)
)
SELECT senderName, max(timestampKafkaIn) AS timestamp, coalesce(sum(d), 0.0) AS distance
FROM steps GROUP BY senderName
