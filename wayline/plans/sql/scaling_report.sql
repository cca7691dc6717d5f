, executors AS (
    SELECT log_name, count(DISTINCT json_extract_string(d, '$."Task Info"."Executor ID"')) AS executors
    FROM ev WHERE json_extract_string(d, '$.Event') = 'SparkListenerTaskEnd' GROUP BY log_name
), workloads AS (
    SELECT log_name, CAST(json_extract_string(d, '$."Job ID"') AS BIGINT) AS jobId,
           arg_min(coalesce(json_extract_string(d, '$.Properties."spark.job.description"'), chr(0)), line_number) AS w
    FROM ev WHERE json_extract_string(d, '$.Event') = 'SparkListenerJobStart' GROUP BY ALL
), report AS (
    SELECT nullif(w, chr(0)) AS workload, coalesce(executors, 0) AS executors, count(*) AS jobs, avg(c - s) AS avgMillis, max(c - s) AS maxMillis
    FROM jobs JOIN workloads USING (log_name, jobId) LEFT JOIN executors USING (log_name)
    WHERE s IS NOT NULL AND c IS NOT NULL GROUP BY ALL
)
SELECT workload, executors, jobs, avgMillis, maxMillis,
       first_value(avgMillis) OVER (PARTITION BY workload ORDER BY executors) / nullif(avgMillis, 0) AS speedUp
FROM report
