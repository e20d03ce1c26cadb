-- Pickup days of the raw yellow feed from the month start on, with trips per day.
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS trips
FROM yellow_tripdata WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1
