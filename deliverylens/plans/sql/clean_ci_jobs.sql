-- Cleaned CI jobs: one row per job_id with a pipeline, invalid end dropped, duration.
SELECT job_id, pipeline_id, trim(name) AS name, lower(trim(status)) AS status,
       CAST(started_at AS TIMESTAMP) AS started_at,
       CASE WHEN finished_at < started_at THEN NULL ELSE CAST(finished_at AS TIMESTAMP) END AS finished_at,
       sha,
       CASE WHEN started_at IS NOT NULL AND finished_at IS NOT NULL AND finished_at >= started_at
            THEN greatest(round(CAST((epoch_us(finished_at) - epoch_us(started_at)) / 60000000.0
                                     AS DECIMAL(18, 6)), 2)::DOUBLE, 0.0)
            ELSE 0.0 END AS duration_minutes
FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id
                                 ORDER BY finished_at DESC NULLS LAST, status DESC NULLS LAST,
                                          pipeline_id, name, started_at, sha) AS rn
    FROM ci_jobs WHERE pipeline_id IS NOT NULL
) d
WHERE rn = 1
