-- Merging an object into an empty one leaves out its null fields.
SELECT customer_id, customer_name AS name,
    json_merge_patch('{}', to_json(address))::VARCHAR AS address_json,
    json_merge_patch('{}', to_json(preferences))::VARCHAR AS preferences_json,
    to_json(tags)::VARCHAR AS tags_json
FROM dim_customer
