WITH bad_pose AS (
    SELECT kafkaPartition, kafkaOffset, bool_or(
        d IS NULL
        OR TRY_CAST(json_extract_string(d, '$.header.stamp.secs') AS BIGINT) IS NULL
        OR TRY_CAST(json_extract_string(d, '$.header.stamp.nsecs') AS BIGINT) IS NULL
        OR TRY_CAST(json_extract_string(d, '$.pose.position.x') AS DOUBLE) IS NULL
        OR TRY_CAST(json_extract_string(d, '$.pose.position.y') AS DOUBLE) IS NULL
        OR TRY_CAST(json_extract_string(d, '$.pose.position.z') AS DOUBLE) IS NULL
        OR isnan(TRY_CAST(json_extract_string(d, '$.pose.position.x') AS DOUBLE))
        OR isnan(TRY_CAST(json_extract_string(d, '$.pose.position.y') AS DOUBLE))
        OR isnan(TRY_CAST(json_extract_string(d, '$.pose.position.z') AS DOUBLE))) AS bad
    FROM (
        SELECT DISTINCT kafkaPartition, kafkaOffset, j,
               CASE WHEN json_valid(regexp_replace(j, ':\s*NaN', ':"NaN"', 'g'))
                     AND json_type(regexp_replace(j, ':\s*NaN', ':"NaN"', 'g')::JSON) = 'OBJECT'
                    THEN regexp_replace(j, ':\s*NaN', ':"NaN"', 'g')::JSON END AS d
        FROM (SELECT kafkaPartition, kafkaOffset, unnest(odomData) AS j FROM sensor_messages)
    ) GROUP BY kafkaPartition, kafkaOffset
), checked AS (
    SELECT m.kafkaPartition, m.kafkaOffset, m.timestampKafkaIn, m.senderName,
           list_filter([
               CASE WHEN NOT coalesce(regexp_full_match(m.findTimestamp, '[0-9]{1,10}'), false) THEN 'bad_device_time' END,
               CASE WHEN coalesce(cardinality(m.wifiData), 0) = 0 THEN 'empty_scan' END,
               CASE WHEN coalesce(len(m.odomData), 0) = 0 THEN 'no_poses' END,
               CASE WHEN coalesce(b.bad, false) THEN 'bad_pose' END], lambda x: x IS NOT NULL) AS reasons
    FROM sensor_messages m LEFT JOIN bad_pose b USING (kafkaPartition, kafkaOffset)
)
SELECT * FROM checked WHERE len(reasons) > 0
