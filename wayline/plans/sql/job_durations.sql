SELECT log_name, jobId, make_timestamp(s * 1000) AS submitted, make_timestamp(c * 1000) AS completed,
       c - s AS millis, result
FROM jobs
