WITH views AS (
    SELECT * FROM audit_log WHERE action_name IN ('getDashboard', 'getPublishedDashboard')
), best AS (
    SELECT request_params['dashboard_id'] AS id, count(*) AS n
    FROM views GROUP BY id ORDER BY n DESC, id NULLS LAST LIMIT 10
)
SELECT 'daily_views' AS dataset, event_date::VARCHAR AS label, count(*) AS value FROM views GROUP BY ALL
UNION ALL
SELECT 'top_dashboards', id, n FROM best
UNION ALL
SELECT 'active_users', NULL, count(DISTINCT user_identity.email) FROM audit_log
UNION ALL
SELECT 'creation_trend', date_trunc('week', event_date)::DATE::VARCHAR, count(*)
FROM audit_log WHERE action_name = 'createDashboard' GROUP BY ALL
