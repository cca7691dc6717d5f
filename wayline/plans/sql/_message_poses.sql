-- Shared prelude: every pose of every distinct message, with its place in the message; NaN literals are read as NaN.
WITH message AS (
    SELECT DISTINCT ON (kafkaPartition, kafkaOffset) * FROM sensor_messages
), pose_text AS (
    SELECT * EXCLUDE (odomData, wifiData), unnest(odomData) AS raw, generate_subscripts(odomData, 1) - 1 AS index FROM message
), pose_doc AS (
    SELECT *, regexp_replace(raw, ':\s*NaN', ':"NaN"', 'g') AS j FROM pose_text
), stamped AS (
    SELECT * EXCLUDE (raw, j),
           TRY_CAST(json_extract_string(j, '$.header.seq') AS BIGINT) AS seq,
           TRY_CAST(json_extract_string(j, '$.header.stamp.secs') AS BIGINT) AS secs,
           TRY_CAST(json_extract_string(j, '$.header.stamp.nsecs') AS BIGINT) AS nanoSecs,
           TRY_CAST(json_extract_string(j, '$.pose.position.x') AS DOUBLE) AS x,
           TRY_CAST(json_extract_string(j, '$.pose.position.y') AS DOUBLE) AS y,
           TRY_CAST(json_extract_string(j, '$.pose.position.z') AS DOUBLE) AS z
    FROM (SELECT * FROM pose_doc WHERE json_valid(j)) WHERE json_type(j::JSON) = 'OBJECT'
), points AS (
    SELECT * FROM stamped
    WHERE secs IS NOT NULL AND nanoSecs IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
      AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
)
