-- Pipelines per status with production counts and mean duration.
SELECT status, count(*) AS count, count(*) FILTER (WHERE is_production) AS production,
       round(CAST(avg(duration_minutes) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_duration
FROM clean_ci_runs
GROUP BY status
