WITH obj AS (
    SELECT topic, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS d
    FROM view_feed
), t AS (
    SELECT replace(topic, 'site-a-', '') AS view,
           CASE topic WHEN 'site-a-odomDist' THEN TRY_CAST(json_extract_string(d, '$.timestamp') AS TIMESTAMPTZ)
                      WHEN 'site-a-wifiStats' THEN TRY_CAST(json_extract_string(d, '$."max(timestampKafkaIn)"') AS TIMESTAMPTZ)
                      ELSE TRY_CAST(json_extract_string(d, '$.timestampKafkaIn') AS TIMESTAMPTZ) END AS __time
    FROM obj WHERE topic IN ('site-a-odomClean', 'site-a-odomDist', 'site-a-wifiData', 'site-a-wifiStats')
)
SELECT view, time_bucket(INTERVAL 1 HOUR, timezone('UTC', __time)) AS hour, count(*) AS rows
FROM t WHERE __time IS NOT NULL GROUP BY ALL
