-- Job counts and mean duration per (name, status).
SELECT name, status, count(*) AS nb_jobs,
       round(CAST(avg(duration_minutes) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_duration_min
FROM clean_ci_jobs
GROUP BY name, status
