-- Failure rate of the twelve latest weeks with pipelines.
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS total,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       round(CAST(100.0 * count(*) FILTER (WHERE status = 'failed') / count(*) AS DECIMAL(18, 6)), 2)::DOUBLE
           AS failure_rate
FROM clean_ci_runs
GROUP BY 1
ORDER BY 1 DESC
LIMIT 12
