WITH r AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS t FROM message_feed
), j AS (
    SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS d FROM r
), typed AS (
    SELECT *,
           coalesce(json_type(d, '$.odomData'), 'NULL') AS odom_type,
           coalesce(json_type(d, '$.wifiData'), 'NULL') AS wifi_type
    FROM j WHERE d IS NOT NULL
)
SELECT topic, "partition", "offset", "timestamp" AS timestampKafkaIn,
       d ->> 'senderName' AS senderName, d ->> 'location' AS location, d ->> 'findTimestamp' AS findTimestamp,
       CASE WHEN odom_type = 'NULL' THEN []::VARCHAR[] ELSE CAST(json_extract(d, '$.odomData') AS VARCHAR[]) END AS odomData,
       CASE WHEN wifi_type = 'NULL' THEN MAP {}::MAP(VARCHAR, INTEGER)
            ELSE CAST(json_extract(d, '$.wifiData') AS MAP(VARCHAR, INTEGER)) END AS wifiData
FROM typed
WHERE json_type(d, '$.senderName') = 'VARCHAR' AND json_type(d, '$.location') = 'VARCHAR'
  AND json_type(d, '$.findTimestamp') = 'VARCHAR'
  AND (odom_type = 'NULL' OR (odom_type = 'ARRAY' AND list_bool_and(
        list_transform(json_extract(d, '$.odomData[*]'), lambda x: json_type(x) = 'VARCHAR')) IS NOT FALSE))
  AND (wifi_type = 'NULL' OR (wifi_type = 'OBJECT' AND list_bool_and(
        list_transform(json_extract(d, '$.wifiData.*'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))) IS NOT FALSE))
