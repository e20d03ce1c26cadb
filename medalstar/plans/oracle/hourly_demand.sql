-- Trips per taxi type, weekday name of the date and pickup hour.
SELECT taxi, dayofweek, CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS trips
FROM {{_fact_labelled}} GROUP BY ALL
