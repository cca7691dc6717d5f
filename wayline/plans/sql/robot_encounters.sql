, timely AS (
    SELECT senderName, secs, nanoSecs, x, y, z FROM points
    WHERE abs(secs + nanoSecs / 1e9 - epoch_us(timestampKafkaIn) / 1e6) <= 86400
), contacts AS (
    SELECT a.senderName AS robotA, b.senderName AS robotB, a.secs AS s, b.secs AS t,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS metres
    FROM timely a JOIN timely b ON a.secs BETWEEN b.secs - 12 AND b.secs + 12 AND a.senderName < b.senderName
    WHERE abs((a.secs - b.secs) + (a.nanoSecs - b.nanoSecs) / 1e9) <= 10
)
SELECT robotA, robotB, count(*) AS contacts, min(metres) AS closest, min(least(s, t)) AS firstSecs, max(greatest(s, t)) AS lastSecs
FROM contacts WHERE metres <= 5 GROUP BY robotA, robotB
