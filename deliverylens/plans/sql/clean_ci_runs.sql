-- Cleaned CI pipelines: one row per pipeline_id with created_at (latest updated_at,
-- then larger status text), known statuses, durations clamped, production flag.
SELECT pipeline_id, lower(trim(status)) AS status, ref, sha,
       CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at,
       CASE WHEN duration_minutes IS NULL OR duration_minutes < 0 THEN 0.0 ELSE duration_minutes END
           AS duration_minutes,
       coalesce(regexp_matches(ref, '(main|master|release|merge-requests)', 'i'), false) AS is_production
FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id
                                 ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
                                          ref, sha, created_at, duration_minutes) AS rn
    FROM ci_pipelines WHERE created_at IS NOT NULL
) d
WHERE rn = 1 AND lower(trim(status)) IN ('success', 'failed', 'canceled', 'running', 'pending')
