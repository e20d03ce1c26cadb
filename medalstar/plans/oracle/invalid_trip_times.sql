-- Bronze trips with impossible clocks per table.
SELECT dataset, CAST(COUNT(*) AS BIGINT) AS checked_rows,
       CAST(COUNT_IF(tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS before_pickup,
       CAST(COUNT_IF(tpep_dropoff_datetime = tpep_pickup_datetime) AS BIGINT) AS zero_length,
       CAST(COUNT_IF(tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR) AS BIGINT) AS over_a_day,
       CAST(COUNT_IF(date IS NOT NULL AND CAST(date AS DATE) <> CAST(tpep_pickup_datetime AS DATE)) AS BIGINT) AS date_mismatch
FROM (SELECT 'yellow' AS dataset, * FROM yellow UNION ALL BY NAME SELECT 'green' AS dataset, * FROM green)
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
GROUP BY dataset
