SELECT *
FROM sensor_readings
WHERE reading_id IN (SELECT min(reading_id) FROM sensor_readings GROUP BY sensor_id, reading_timestamp)
