SELECT 'gold_states' AS audience, customer_id, customer_name AS name, address.city, preferences.loyalty_tier
FROM dim_customer
WHERE preferences.loyalty_tier = 'Gold' AND address.state IN ('OR', 'TX')
UNION ALL
SELECT 'vip', customer_id, customer_name, address.city, preferences.loyalty_tier
FROM dim_customer
WHERE list_contains(tags, 'vip')
