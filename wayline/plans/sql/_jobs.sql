-- Shared prelude: parsed job events, one row per line that is a JSON object with an Event.
WITH ev AS (
    SELECT log_name, line_number, line::JSON AS d FROM job_events
    WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
), e AS (
    SELECT log_name, line_number, json_extract_string(d, '$.Event') AS event,
           TRY_CAST(json_extract_string(d, '$."Job ID"') AS BIGINT) AS jobId,
           TRY_CAST(json_extract_string(d, '$."Submission Time"') AS BIGINT) AS submissionTime,
           TRY_CAST(json_extract_string(d, '$."Completion Time"') AS BIGINT) AS completionTime,
           json_extract_string(d, '$."Job Result".Result') AS result
    FROM ev WHERE json_extract_string(d, '$.Event') IS NOT NULL
), jobs AS (
    SELECT log_name, jobId,
           min(submissionTime) FILTER (WHERE event = 'SparkListenerJobStart') AS s,
           max(completionTime) FILTER (WHERE event = 'SparkListenerJobEnd') AS c,
           bool_or(event = 'SparkListenerJobStart') AS has_start,
           bool_or(event = 'SparkListenerJobEnd') AS has_end,
           arg_max(result, completionTime) FILTER (WHERE event = 'SparkListenerJobEnd') AS result
    FROM e WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd') AND jobId IS NOT NULL
    GROUP BY log_name, jobId
)
