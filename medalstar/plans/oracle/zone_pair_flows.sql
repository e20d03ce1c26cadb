-- Trips and distance per pickup and drop-off zone pair.
SELECT pickup_location_id, dropoff_location_id, CAST(COUNT(*) AS BIGINT) AS trips, SUM(trip_distance) AS trip_distance
FROM {{fact_trips}} GROUP BY ALL
