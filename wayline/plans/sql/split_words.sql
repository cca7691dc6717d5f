WITH l AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS line FROM text_lines
), t AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END
               AS tokens
    FROM l WHERE line IS NOT NULL
)
SELECT topic, "partition", "offset", (generate_subscripts(tokens, 1) - 1)::INTEGER AS position,
       unnest(tokens) AS word, "timestamp"
FROM t
