WITH poses AS (
    SELECT unnest(odomData) AS text FROM sensor_messages
), documents AS (
    -- NaN is no JSON, but a number here
    SELECT try_cast(regexp_replace(text, ':\s*NaN', ': 0.5', 'g') AS JSON) AS d FROM poses
), objects AS (
    SELECT CASE WHEN json_type(d) = 'OBJECT' THEN d END AS d FROM documents
), fields AS (
    SELECT unnest(['header.seq', 'header.stamp.secs', 'header.stamp.nsecs', 'header.frame_id', 'pose.position.x', 'pose.position.y', 'pose.position.z',
                   'pose.orientation.x', 'pose.orientation.y', 'pose.orientation.z', 'pose.orientation.w']) AS field,
           unnest(['integer', 'integer', 'integer', 'text', 'number', 'number', 'number', 'number', 'number', 'number', 'number']) AS type
), kinds AS (
    SELECT field, type, d IS NULL AS unreadable, coalesce(json_type(d, '$.' || field), 'NULL') AS found FROM objects CROSS JOIN fields
), judged AS (
    SELECT *, CASE type WHEN 'text' THEN found = 'VARCHAR' WHEN 'integer' THEN found IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                        ELSE found IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') END AS fits FROM kinds
)
SELECT field, type, count(*) FILTER (WHERE fits AND NOT unreadable) AS filled, count(*) FILTER (WHERE found = 'NULL' AND NOT unreadable) AS missing,
       count(*) FILTER (WHERE NOT fits AND found <> 'NULL' AND NOT unreadable) AS wrongType, count(*) FILTER (WHERE unreadable) AS unreadable
FROM judged GROUP BY field, type
