-- Shared prelude: the accepted records of each view of deployment site-a, typed, with __time.
WITH obj AS (
    SELECT origin, topic, "partition", "offset", "timestamp" AS record,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS d
    FROM view_feed
), odometry AS (
    SELECT origin, TRY_CAST(json_extract_string(d, '$.timestampKafkaIn') AS TIMESTAMPTZ) AS __time,
           json_extract_string(d, '$.senderName') AS senderName, json_extract_string(d, '$.location') AS location,
           TRY_CAST(json_extract_string(d, '$.seq') AS BIGINT) AS seq, json_extract_string(d, '$.frame_id') AS frame_id,
           TRY_CAST(json_extract_string(d, '$.secs') AS BIGINT) AS secs,
           TRY_CAST(json_extract_string(d, '$.nanoSecs') AS BIGINT) AS nanoSecs,
           TRY_CAST(json_extract_string(d, '$.positionX') AS DOUBLE) AS positionX,
           TRY_CAST(json_extract_string(d, '$.positionY') AS DOUBLE) AS positionY,
           TRY_CAST(json_extract_string(d, '$.positionZ') AS DOUBLE) AS positionZ,
           TRY_CAST(json_extract_string(d, '$.orientationX') AS DOUBLE) AS orientationX,
           TRY_CAST(json_extract_string(d, '$.orientationY') AS DOUBLE) AS orientationY,
           TRY_CAST(json_extract_string(d, '$.orientationZ') AS DOUBLE) AS orientationZ,
           TRY_CAST(json_extract_string(d, '$.orientationW') AS DOUBLE) AS orientationW,
           "partition", "offset", record
    FROM obj WHERE topic = 'site-a-odomClean'
      AND TRY_CAST(json_extract_string(d, '$.timestampKafkaIn') AS TIMESTAMPTZ) IS NOT NULL
), distance AS (
    SELECT TRY_CAST(json_extract_string(d, '$.timestamp') AS TIMESTAMPTZ) AS __time,
           json_extract_string(d, '$.sendername') AS senderName,
           TRY_CAST(json_extract_string(d, '$.distance') AS DOUBLE) AS distance,
           record, "partition", "offset"
    FROM obj WHERE topic = 'site-a-odomDist' AND origin = 'speed'
      AND TRY_CAST(json_extract_string(d, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL
), readings AS (
    SELECT TRY_CAST(json_extract_string(d, '$.timestampKafkaIn') AS TIMESTAMPTZ) AS __time,
           json_extract_string(d, '$.senderName') AS senderName, json_extract_string(d, '$.location') AS location,
           CAST(json_extract(d, '$.odomData') AS VARCHAR[]) AS odomData,
           json_extract_string(d, '$.timestampFind') AS timestampFind,
           TRY_CAST(json_extract_string(d, '$.wifiAvg') AS DOUBLE) AS wifiAvg,
           "partition", "offset"
    FROM obj WHERE topic = 'site-a-wifiData' AND origin = 'speed'
      AND TRY_CAST(json_extract_string(d, '$.timestampKafkaIn') AS TIMESTAMPTZ) IS NOT NULL
), stats AS (
    SELECT TRY_CAST(json_extract_string(d, '$."max(timestampKafkaIn)"') AS TIMESTAMPTZ) AS __time,
           json_extract_string(d, '$.senderName') AS senderName, json_extract_string(d, '$.location') AS location,
           TRY_CAST(json_extract_string(d, '$."max(wifiAvg)"') AS DOUBLE) AS maxWifi,
           TRY_CAST(json_extract_string(d, '$."min(wifiAvg)"') AS DOUBLE) AS minWifi,
           TRY_CAST(json_extract_string(d, '$."avg(wifiAvg)"') AS DOUBLE) AS avgWifi,
           TRY_CAST(json_extract_string(d, '$."count(wifiAvg)"') AS BIGINT) AS readings,
           record, "partition", "offset"
    FROM obj WHERE topic = 'site-a-wifiStats' AND origin = 'speed'
      AND TRY_CAST(json_extract_string(d, '$."max(timestampKafkaIn)"') AS TIMESTAMPTZ) IS NOT NULL
)
