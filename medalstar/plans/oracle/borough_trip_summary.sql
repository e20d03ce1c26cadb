-- Trips, revenue and distance per pickup borough and taxi type.
SELECT borough, taxi, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(38, 0)) AS total_amount,
       SUM(trip_distance) AS trip_distance
FROM {{_fact_labelled}} GROUP BY borough, taxi
