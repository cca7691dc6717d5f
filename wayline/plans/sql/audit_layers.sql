, records AS (
    SELECT origin, d, TRY_CAST(json_extract_string(d, '$.timestampKafkaIn') AS TIMESTAMPTZ) AS __time
    FROM obj WHERE topic = 'site-a-odomClean'
), poses AS (
    SELECT __time, json_extract_string(d, ['$.timestampKafkaIn', '$.senderName', '$.location', '$.frame_id']) AS texts,
           list_transform(json_extract_string(d, ['$.seq', '$.secs', '$.nanoSecs', '$.positionX', '$.positionY', '$.positionZ',
                                                  '$.orientationX', '$.orientationY', '$.orientationZ', '$.orientationW']),
                          lambda v: TRY_CAST(v AS DOUBLE)) AS numbers,
           bool_or(origin = 'batch') AS b, bool_or(origin = 'speed') AS s
    FROM records WHERE __time <= (SELECT max(__time) FROM records WHERE origin = 'batch')
    GROUP BY __time, texts, numbers
)
SELECT date_trunc('hour', __time) AS hour, count(*) FILTER (WHERE b AND s) AS inBoth, count(*) FILTER (WHERE b AND NOT s) AS onlyBatch,
       count(*) FILTER (WHERE s AND NOT b) AS onlySpeed
FROM poses GROUP BY hour
