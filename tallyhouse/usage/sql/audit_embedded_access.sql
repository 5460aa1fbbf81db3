SELECT row_number() OVER (ORDER BY event_date DESC, event_id DESC)::INT AS place,
    request_params['settingTypeName'] AS setting_type, source_ip_address, user_identity.email AS user_email,
    action_name, event_date
FROM audit_log
WHERE event_date >= DATE '2024-11-30' AND setting_type ILIKE 'aibi%'
QUALIFY place <= 20
