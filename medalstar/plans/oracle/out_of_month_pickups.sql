-- Pickups outside January 2024 per trip table and pickup day.
SELECT table_name, CAST(p AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS trips FROM (
    SELECT 'yellow_tripdata' AS table_name, tpep_pickup_datetime AS p FROM yellow_tripdata
    UNION ALL SELECT 'green_tripdata', lpep_pickup_datetime FROM green_tripdata
    UNION ALL SELECT 'yellow', tpep_pickup_datetime FROM yellow
    UNION ALL SELECT 'green', tpep_pickup_datetime FROM green
) WHERE p IS NOT NULL AND (p < TIMESTAMP '2024-01-01 00:00:00' OR p >= TIMESTAMP '2024-02-01 00:00:00')
GROUP BY table_name, day
