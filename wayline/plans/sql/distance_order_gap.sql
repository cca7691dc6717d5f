, steps AS (
    SELECT senderName,
           sqrt(pow(positionX - lag(positionX) OVER t, 2) + pow(positionY - lag(positionY) OVER t, 2)
                + pow(positionZ - lag(positionZ) OVER t, 2)) AS dt,
           sqrt(pow(positionX - lag(positionX) OVER a, 2) + pow(positionY - lag(positionY) OVER a, 2)
                + pow(positionZ - lag(positionZ) OVER a, 2)) AS da
    FROM kept
    WINDOW t AS (PARTITION BY senderName ORDER BY secs, nanoSecs, seq NULLS FIRST, positionX, positionY, positionZ),
           a AS (PARTITION BY senderName ORDER BY timestampKafkaIn, seq NULLS FIRST, secs, nanoSecs,
                 positionX, positionY, positionZ)
)
SELECT senderName, coalesce(sum(dt), 0.0) AS exactDistance, coalesce(sum(da), 0.0) AS arrivalDistance,
       coalesce(sum(da), 0.0) - coalesce(sum(dt), 0.0) AS gap
FROM steps GROUP BY senderName
