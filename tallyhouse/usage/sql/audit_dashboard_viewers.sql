SELECT row_number() OVER (ORDER BY event_time DESC, event_id DESC)::INT AS place,
    event_date, user_identity.email AS viewer, action_name, source_ip_address
FROM audit_log
WHERE event_date >= DATE '2024-11-30' AND action_name IN ('getDashboard', 'getPublishedDashboard')
    AND request_params['dashboard_id'] = 'dash-00000001'
QUALIFY place <= 50
