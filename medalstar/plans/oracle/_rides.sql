-- Distinct rides of both raw files, without refunds.
SELECT 'YELLOW' AS taxi, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS "do",
       RatecodeID AS rate, passenger_count, trip_distance, fare_amount
FROM (SELECT DISTINCT * FROM yellow_tripdata) WHERE NOT coalesce(fare_amount < 0, false)
UNION ALL
SELECT 'GREEN', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       RatecodeID, passenger_count, trip_distance, fare_amount
FROM (SELECT DISTINCT * FROM green_tripdata) WHERE NOT coalesce(fare_amount < 0, false)
