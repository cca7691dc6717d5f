, steps AS (
    SELECT senderName,
           time_bucket(INTERVAL 1 HOUR, make_timestamp(secs * 1000000 + nanoSecs // 1000)) AS hour,
           sqrt(pow(positionX - lag(positionX) OVER w, 2) + pow(positionY - lag(positionY) OVER w, 2)
                + pow(positionZ - lag(positionZ) OVER w, 2)) AS d
    FROM kept
    WINDOW w AS (PARTITION BY senderName ORDER BY secs, nanoSecs, seq NULLS FIRST, positionX, positionY, positionZ)
)
SELECT senderName, hour, coalesce(sum(d), 0.0) AS distance FROM steps GROUP BY senderName, hour
