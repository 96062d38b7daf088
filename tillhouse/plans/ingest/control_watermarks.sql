WITH runs AS (
    SELECT *,
           CASE WHEN status = 'SUCCESS' AND regexp_full_match(last_run_timestamp, '\d{4}(-\d\d){3}(:\d\d){2}')
                THEN try_strptime(last_run_timestamp, '%Y-%m-%d-%H:%M:%S') END AS usable
    FROM ingest_runs
), marked AS (
    SELECT *, max(run_id) FILTER (usable IS NOT NULL) OVER (PARTITION BY job_name) AS usable_run FROM runs
)
SELECT job_name,
       coalesce(max(usable) FILTER (run_id = usable_run), TIMESTAMP '1900-01-01') AS watermark,
       max(run_id) AS last_run_id,
       arg_max(status, run_id) AS last_status,
       count(*) FILTER (status = 'FAILED' AND (usable_run IS NULL OR run_id > usable_run)) AS failures_since
FROM marked
GROUP BY job_name
