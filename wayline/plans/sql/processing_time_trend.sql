, workloads AS (
    SELECT log_name, CAST(json_extract_string(d, '$."Job ID"') AS BIGINT) AS jobId,
           arg_min(coalesce(json_extract_string(d, '$.Properties."spark.job.description"'), chr(0)), line_number) AS w
    FROM ev WHERE json_extract_string(d, '$.Event') = 'SparkListenerJobStart' GROUP BY ALL
), timed AS (
    SELECT log_name, w, c - s AS millis, (s - min(s) OVER (PARTITION BY log_name)) / 60000 AS minutes
    FROM jobs JOIN workloads USING (log_name, jobId) WHERE s IS NOT NULL AND c IS NOT NULL
)
SELECT log_name, nullif(w, chr(0)) AS workload, count(*) AS jobs,
       CASE WHEN min(minutes) < max(minutes) THEN regr_slope(millis, minutes) END AS growth
FROM timed GROUP BY log_name, w
