-- Shared prelude: every pose of every landed message, parsed; NaN literals are read as NaN.
WITH pose_text AS (
    SELECT timestampKafkaIn, senderName, location, unnest(odomData) AS j FROM sensor_messages
), pose_doc AS (
    SELECT timestampKafkaIn, senderName, location,
           CASE WHEN json_valid(regexp_replace(j, ':\s*NaN', ':"NaN"', 'g'))
                 AND json_type(regexp_replace(j, ':\s*NaN', ':"NaN"', 'g')::JSON) = 'OBJECT'
                THEN regexp_replace(j, ':\s*NaN', ':"NaN"', 'g')::JSON END AS d
    FROM pose_text
), poses AS (
    SELECT timestampKafkaIn, senderName, location,
           TRY_CAST(json_extract_string(d, '$.header.seq') AS BIGINT) AS seq,
           json_extract_string(d, '$.header.frame_id') AS frame_id,
           TRY_CAST(json_extract_string(d, '$.header.stamp.secs') AS BIGINT) AS secs,
           TRY_CAST(json_extract_string(d, '$.header.stamp.nsecs') AS BIGINT) AS nanoSecs,
           TRY_CAST(json_extract_string(d, '$.pose.position.x') AS DOUBLE) AS positionX,
           TRY_CAST(json_extract_string(d, '$.pose.position.y') AS DOUBLE) AS positionY,
           TRY_CAST(json_extract_string(d, '$.pose.position.z') AS DOUBLE) AS positionZ,
           TRY_CAST(json_extract_string(d, '$.pose.orientation.x') AS DOUBLE) AS orientationX,
           TRY_CAST(json_extract_string(d, '$.pose.orientation.y') AS DOUBLE) AS orientationY,
           TRY_CAST(json_extract_string(d, '$.pose.orientation.z') AS DOUBLE) AS orientationZ,
           TRY_CAST(json_extract_string(d, '$.pose.orientation.w') AS DOUBLE) AS orientationW
    FROM pose_doc
), kept AS (
    SELECT * FROM poses
    WHERE secs IS NOT NULL AND nanoSecs IS NOT NULL
      AND positionX IS NOT NULL AND positionY IS NOT NULL AND positionZ IS NOT NULL
      AND NOT isnan(positionX) AND NOT isnan(positionY) AND NOT isnan(positionZ)
)
