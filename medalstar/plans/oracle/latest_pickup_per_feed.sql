-- The latest pickup time of each raw feed.
SELECT 'yellow' AS feed, MAX(tpep_pickup_datetime) AS latest_pickup FROM yellow_tripdata
UNION ALL SELECT 'green', MAX(lpep_pickup_datetime) FROM green_tripdata
