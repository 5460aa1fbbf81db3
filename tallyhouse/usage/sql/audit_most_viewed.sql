WITH dashboards AS (
    SELECT request_params['dashboard_id'] AS dashboard_id, count(*) AS view_count,
        count(DISTINCT user_identity.email) AS unique_viewers
    FROM audit_log
    WHERE event_date >= DATE '2024-11-30' AND action_name IN ('getDashboard', 'getPublishedDashboard')
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY view_count DESC, dashboard_id NULLS LAST)::INT AS place, *
FROM dashboards
QUALIFY place <= 10
