SELECT event_date, request_params['dashboard_id'] AS dashboard_id, count(*) AS view_count,
    count(DISTINCT user_identity.email) AS unique_viewers, max(event_time) AS last_viewed_at
FROM audit_log
WHERE action_name IN ('getDashboard', 'getPublishedDashboard')
GROUP BY ALL
