, ordered AS (
    SELECT senderName, secs, nanoSecs,
           max(struct_pack(s := secs, n := nanoSecs)) OVER (
               PARTITION BY senderName ORDER BY timestampKafkaIn, seq NULLS FIRST, secs, nanoSecs,
               positionX, positionY, positionZ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM kept
)
SELECT senderName, count(*) AS poses,
       count(*) FILTER (WHERE prior IS NOT NULL AND (prior.s > secs OR (prior.s = secs AND prior.n > nanoSecs)))
           AS latePoses
FROM ordered GROUP BY senderName
