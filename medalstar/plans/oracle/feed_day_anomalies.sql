-- Daily volume, mean bill and completeness of both bronze tables, with their medians and median distances.
WITH bronze AS (SELECT 'yellow' AS dataset, * FROM yellow UNION ALL BY NAME SELECT 'green' AS dataset, * FROM green),
found AS (
    SELECT dataset, CAST(tpep_pickup_datetime AS DATE) AS day, CAST(count(*) AS DOUBLE) AS trips,
           CAST(sum(CAST(replace(total_amount, ',', '.') AS DECIMAL(38, 2))) AS DOUBLE) / nullif(count(total_amount), 0) AS mean_total,
           100.0 * count(*) FILTER (WHERE (CAST(vendorid AS VARCHAR) || CAST(ratecodeid AS VARCHAR) || CAST(store_and_fwd_flag AS VARCHAR) || CAST(trip_distance AS VARCHAR) || CAST(tpep_pickup_datetime AS VARCHAR) || CAST(tpep_dropoff_datetime AS VARCHAR)
           || CAST(fare_amount AS VARCHAR) || CAST(extra AS VARCHAR) || CAST(mta_tax AS VARCHAR) || CAST(tip_amount AS VARCHAR) || CAST(tolls_amount AS VARCHAR) || CAST(congestion_surcharge AS VARCHAR)
           || CAST(improvement_surcharge AS VARCHAR) || CAST(airport_fee AS VARCHAR) || CAST(date AS VARCHAR) || CAST(taxi AS VARCHAR) || CAST(pulocationid AS VARCHAR) || CAST(dolocationid AS VARCHAR)
           || CAST(payment_type AS VARCHAR) || CAST(passenger_count AS VARCHAR)) IS NULL) / count(*) AS incomplete_percent
    FROM bronze WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
),
month AS (
    SELECT dataset, CAST(day AS DATE) AS day
    FROM (SELECT unnest(['yellow', 'green']) AS dataset), generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS s(day)
),
days AS (
    SELECT dataset, day, coalesce(trips, 0) AS trips, mean_total, incomplete_percent
    FROM found FULL JOIN month USING (dataset, day)
),
measures AS (UNPIVOT days ON trips, mean_total, incomplete_percent INTO NAME measure VALUE value),
usual AS (SELECT *, median(value) OVER (PARTITION BY dataset, measure) AS usual FROM measures),
spread AS (SELECT *, median(abs(value - usual)) OVER (PARTITION BY dataset, measure) AS spread FROM usual)
SELECT *, abs(value - usual) > 3.5 * 1.4826 * spread AS unusual FROM spread
