SELECT log_name, line_number, event, jobId, submissionTime, completionTime, result,
       TIMESTAMPTZ '2010-01-01 00:00:00+00' AS __time
FROM e WHERE starts_with(event, 'SparkListenerJob')
