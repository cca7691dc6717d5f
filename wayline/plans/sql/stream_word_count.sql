WITH l AS (
    SELECT "timestamp", try(decode(value)) AS line FROM text_lines
), t AS (
    SELECT "timestamp",
           CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END
               AS tokens
    FROM l WHERE line IS NOT NULL
), w AS (
    SELECT max("timestamp") - INTERVAL 30 SECOND AS mark FROM text_lines
)
SELECT value, "timestamp", count(*) AS count
FROM (SELECT unnest(tokens) AS value, "timestamp" FROM t), w
WHERE "timestamp" <= w.mark
GROUP BY value, "timestamp"
