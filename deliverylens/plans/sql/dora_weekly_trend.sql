-- Weekly CI trend by calendar year + ISO week label.
SELECT strftime(created_at, '%Y') || '-W' || lpad(CAST(week(created_at) AS VARCHAR), 2, '0') AS week,
       count(*) AS total_pipelines,
       count(*) FILTER (WHERE status = 'success') AS success_pipelines,
       count(*) FILTER (WHERE status = 'failed') AS failed_pipelines,
       round(CAST(100.0 * count(*) FILTER (WHERE status = 'failed') / count(*) AS DECIMAL(18, 6)), 2)::DOUBLE
           AS change_failure_rate,
       count(*) FILTER (WHERE is_production) AS deployment_count
FROM clean_ci_runs
GROUP BY 1
