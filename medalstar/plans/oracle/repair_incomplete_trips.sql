-- Incomplete bronze rows that a date from the pickup, or an amount from the total, completes.
WITH bronze AS (SELECT 'yellow' AS dataset, * FROM yellow UNION ALL BY NAME SELECT 'green' AS dataset, * FROM green),
amounts AS (
    SELECT *, CASE WHEN CAST(fare_amount IS NULL AS INT) + CAST(extra IS NULL AS INT) + CAST(mta_tax IS NULL AS INT) + CAST(tip_amount IS NULL AS INT)
             + CAST(tolls_amount IS NULL AS INT) + CAST(congestion_surcharge IS NULL AS INT) + CAST(improvement_surcharge IS NULL AS INT) + CAST(airport_fee IS NULL AS INT) = 1
        THEN replace(CAST(CAST(CAST(replace(total_amount, ',', '.') AS DECIMAL(38, 2))
           - coalesce(CAST(replace(fare_amount, ',', '.') AS DECIMAL(38, 2)), 0)
           - coalesce(CAST(replace(extra, ',', '.') AS DECIMAL(38, 2)), 0)
           - coalesce(CAST(replace(mta_tax, ',', '.') AS DECIMAL(38, 2)), 0)
           - coalesce(CAST(replace(tip_amount, ',', '.') AS DECIMAL(38, 2)), 0)
           - coalesce(CAST(replace(tolls_amount, ',', '.') AS DECIMAL(38, 2)), 0)
           - coalesce(CAST(replace(congestion_surcharge, ',', '.') AS DECIMAL(38, 2)), 0)
           - coalesce(CAST(replace(improvement_surcharge, ',', '.') AS DECIMAL(38, 2)), 0)
           - coalesce(CAST(replace(airport_fee, ',', '.') AS DECIMAL(38, 2)), 0)
           AS DECIMAL(38, 2)) AS VARCHAR), '.', ',') END AS rest
    FROM bronze
),
repaired AS (
SELECT dataset, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, coalesce(fare_amount, rest) AS fare_amount, coalesce(extra, rest) AS extra, coalesce(mta_tax, rest) AS mta_tax, coalesce(tip_amount, rest) AS tip_amount, coalesce(tolls_amount, rest) AS tolls_amount, coalesce(improvement_surcharge, rest) AS improvement_surcharge, total_amount, coalesce(congestion_surcharge, rest) AS congestion_surcharge, coalesce(airport_fee, rest) AS airport_fee, coalesce(date, strftime(tpep_pickup_datetime, '%Y-%m-%d')) AS date, taxi,
       list_filter([CASE WHEN date IS NULL AND tpep_pickup_datetime IS NOT NULL THEN 'date' END,
       CASE WHEN fare_amount IS NULL AND rest IS NOT NULL THEN 'fare_amount' END,
       CASE WHEN extra IS NULL AND rest IS NOT NULL THEN 'extra' END,
       CASE WHEN mta_tax IS NULL AND rest IS NOT NULL THEN 'mta_tax' END,
       CASE WHEN tip_amount IS NULL AND rest IS NOT NULL THEN 'tip_amount' END,
       CASE WHEN tolls_amount IS NULL AND rest IS NOT NULL THEN 'tolls_amount' END,
       CASE WHEN congestion_surcharge IS NULL AND rest IS NOT NULL THEN 'congestion_surcharge' END,
       CASE WHEN improvement_surcharge IS NULL AND rest IS NOT NULL THEN 'improvement_surcharge' END,
       CASE WHEN airport_fee IS NULL AND rest IS NOT NULL THEN 'airport_fee' END], lambda x: x IS NOT NULL) AS repaired_fields
FROM amounts
)
SELECT * FROM repaired
WHERE len(repaired_fields) > 0
  AND (CAST(vendorid AS VARCHAR) || CAST(ratecodeid AS VARCHAR) || CAST(store_and_fwd_flag AS VARCHAR) || CAST(trip_distance AS VARCHAR) || CAST(tpep_pickup_datetime AS VARCHAR) || CAST(tpep_dropoff_datetime AS VARCHAR)
           || CAST(fare_amount AS VARCHAR) || CAST(extra AS VARCHAR) || CAST(mta_tax AS VARCHAR) || CAST(tip_amount AS VARCHAR) || CAST(tolls_amount AS VARCHAR) || CAST(congestion_surcharge AS VARCHAR)
           || CAST(improvement_surcharge AS VARCHAR) || CAST(airport_fee AS VARCHAR) || CAST(date AS VARCHAR) || CAST(taxi AS VARCHAR) || CAST(pulocationid AS VARCHAR) || CAST(dolocationid AS VARCHAR)
           || CAST(payment_type AS VARCHAR) || CAST(passenger_count AS VARCHAR)) IS NOT NULL
