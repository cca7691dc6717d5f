-- continues the pose prelude
, r AS (
    SELECT list_sum(map_values(wifiData))::DOUBLE / nullif(len(map_values(wifiData)), 0) AS v FROM sensor_messages
)
SELECT 'wifiAvg' AS "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max FROM r
UNION ALL SELECT 'seq', count(seq), avg(seq::DOUBLE), stddev_samp(seq::DOUBLE), min(seq)::DOUBLE, max(seq)::DOUBLE FROM poses
UNION ALL SELECT 'secs', count(secs), avg(secs::DOUBLE), stddev_samp(secs::DOUBLE), min(secs)::DOUBLE, max(secs)::DOUBLE FROM poses
UNION ALL SELECT 'nanoSecs', count(nanoSecs), avg(nanoSecs::DOUBLE), stddev_samp(nanoSecs::DOUBLE), min(nanoSecs)::DOUBLE, max(nanoSecs)::DOUBLE FROM poses
UNION ALL SELECT 'positionX', count(positionX), avg(positionX), stddev_samp(positionX), min(positionX), max(positionX) FROM poses
UNION ALL SELECT 'positionY', count(positionY), avg(positionY), stddev_samp(positionY), min(positionY), max(positionY) FROM poses
UNION ALL SELECT 'positionZ', count(positionZ), avg(positionZ), stddev_samp(positionZ), min(positionZ), max(positionZ) FROM poses
