-- Trips per pickup zone in 15-minute pickup windows over both bronze tables.
SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start, pulocationid, CAST(COUNT(*) AS BIGINT) AS trips
FROM {{_bronze}} WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
