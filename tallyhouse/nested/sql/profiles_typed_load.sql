SELECT customer_id, customer_name AS name, address.street, address.city, address.state, address.zipcode,
    preferences.favorite_category, preferences.notifications_enabled, preferences.loyalty_tier,
    len(tags)::INT AS tag_count
FROM dim_customer
