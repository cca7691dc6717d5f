, placed AS (
    SELECT *, row_number() OVER w AS place, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2 + (z - lag(z) OVER w) ** 2) AS metres,
           coalesce((secs::HUGEINT - lag(secs) OVER w) * 1000000000 + nanoSecs - lag(nanoSecs) OVER w > 1800::HUGEINT * 1000000000, true) AS starts
    FROM points
    WINDOW w AS (PARTITION BY senderName ORDER BY secs, nanoSecs, seq NULLS FIRST, x, y, z, kafkaPartition, kafkaOffset)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY senderName ORDER BY place) AS trip FROM placed
)
SELECT senderName, trip, to_timestamp(arg_min(secs, place)) AS startTime, to_timestamp(arg_max(secs, place)) AS endTime,
       lower(trim(arg_min(location, place))) AS fromRoom, lower(trim(arg_max(location, place))) AS toRoom,
       count(*) AS poses, coalesce(sum(metres) FILTER (WHERE NOT starts), 0.0) AS distance
FROM numbered GROUP BY senderName, trip
