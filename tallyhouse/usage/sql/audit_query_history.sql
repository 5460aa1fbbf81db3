WITH runs AS (
    SELECT user_identity.email AS user_email, request_params['status'] AS status,
        try_cast(regexp_extract(request_params['duration_ms'], '^[0-9]{1,12}$') AS BIGINT) AS duration,
        try_cast(regexp_extract(request_params['files_total'], '^[0-9]{1,12}$') AS BIGINT) AS files,
        try_cast(regexp_extract(request_params['files_pruned'], '^[0-9]{1,12}$') AS BIGINT) AS pruned
    FROM audit_log
    WHERE action_name = 'runQuery'
)
SELECT user_email, count(*) AS run_count, count(*) FILTER (status = 'Failed') AS failed_count,
    sum(duration)::BIGINT AS total_duration_ms, sum(duration) / nullif(count(duration), 0) AS avg_duration_ms,
    max(duration) AS max_duration_ms,
    100 * sum(pruned) FILTER (files IS NOT NULL) / nullif(sum(files) FILTER (pruned IS NOT NULL), 0) AS pruned_pct
FROM runs
GROUP BY user_email
