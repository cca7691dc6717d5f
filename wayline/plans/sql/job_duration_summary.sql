SELECT log_name, count(*) FILTER (WHERE has_start) AS jobs,
       count(*) FILTER (WHERE has_start AND has_end) AS finished,
       count(*) FILTER (WHERE has_end AND result = 'JobFailed') AS failed,
       avg(c - s) FILTER (WHERE has_start AND has_end) AS avgMillis,
       max(c - s) FILTER (WHERE has_start AND has_end) AS maxMillis
FROM jobs GROUP BY log_name
