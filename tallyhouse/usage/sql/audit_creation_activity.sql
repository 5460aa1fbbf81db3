SELECT event_date, user_identity.email AS creator, count(*) AS dashboards_created
FROM audit_log
WHERE event_date >= DATE '2024-12-23' AND action_name = 'createDashboard'
GROUP BY ALL
