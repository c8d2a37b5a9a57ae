-- The ten job names with most failures.
SELECT CAST(row_number() OVER (ORDER BY failures DESC, name) AS INTEGER) AS rank, name, failures, avg_duration
FROM (
    SELECT name, count(*) AS failures,
           round(CAST(avg(duration_minutes) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_duration
    FROM clean_ci_jobs WHERE status = 'failed' GROUP BY name
) g
ORDER BY failures DESC, name
LIMIT 10
