WITH u AS (
    SELECT DISTINCT ON (kafkaPartition, kafkaOffset) kafkaPartition, kafkaOffset, odomData,
           list_filter(map_values(wifiData), lambda v: v BETWEEN -90 AND -30) AS heard
    FROM sensor_messages
), t AS (
    SELECT kafkaPartition, kafkaOffset, heard, regexp_replace(unnest(odomData), ':\s*NaN', ':"NaN"', 'g') AS j FROM u
), p AS (
    SELECT kafkaPartition, kafkaOffset, heard,
           TRY_CAST(json_extract_string(j, '$.header.stamp.secs') AS BIGINT) AS secs,
           TRY_CAST(json_extract_string(j, '$.header.stamp.nsecs') AS BIGINT) AS nanos,
           TRY_CAST(json_extract_string(j, '$.pose.position.x') AS DOUBLE) AS x,
           TRY_CAST(json_extract_string(j, '$.pose.position.y') AS DOUBLE) AS y,
           TRY_CAST(json_extract_string(j, '$.pose.position.z') AS DOUBLE) AS z
    FROM t WHERE json_valid(j)
), last AS (
    SELECT * FROM p
    WHERE secs IS NOT NULL AND nanos IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
      AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
    QUALIFY row_number() OVER (PARTITION BY kafkaPartition, kafkaOffset
                               ORDER BY secs DESC, nanos DESC, x DESC, y DESC, z DESC) = 1
)
SELECT floor(x / 5) * 5 AS x, floor(y / 5) * 5 AS y, count(*) AS messages, avg(len(heard))::DOUBLE AS accessPoints,
       avg(list_max(heard))::DOUBLE AS strongest
FROM last GROUP BY 1, 2
