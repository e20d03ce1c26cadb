-- Median speed of fact trips per pickup borough and hour, over trips that end after they start.
SELECT l.borough, CAST(hour(f.pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips,
       quantile_cont(f.trip_distance / (date_diff('microsecond', f.pickup_datetime, f.dropoff_datetime) / 3.6e9::DOUBLE), 0.5) AS median_mph
FROM {{fact_trips}} f JOIN {{dim_location}} l ON f.pickup_location_id = l.locationid
WHERE f.dropoff_datetime > f.pickup_datetime
GROUP BY ALL
