-- The silver suite on the five dimensions: 13 no-NULL checks, and valid month and day.
WITH taxi AS (SELECT * FROM {{dim_taxi}}), pc AS (SELECT * FROM {{dim_passenger_count}}),
     dd AS (SELECT * FROM {{dim_date}}), pay AS (SELECT * FROM {{dim_payment_type}}), loc AS (SELECT * FROM {{dim_location}}),
     measured AS (
    SELECT 'silver_dim_taxi' AS dataset, 'missing_percent' AS metric, 'taxi_id' AS column_name, COUNT_IF(taxi_id IS NULL) AS bad, COUNT(*) AS n FROM taxi
    UNION ALL SELECT 'silver_dim_taxi', 'missing_percent', 'taxi', COUNT_IF(taxi IS NULL), COUNT(*) FROM taxi
    UNION ALL SELECT 'silver_dim_passenger_count', 'missing_percent', 'passenger_count_id', COUNT_IF(passenger_count_id IS NULL), COUNT(*) FROM pc
    UNION ALL SELECT 'silver_dim_passenger_count', 'missing_percent', 'passenger_count', COUNT_IF(passenger_count IS NULL), COUNT(*) FROM pc
    UNION ALL SELECT 'silver_dim_date', 'missing_percent', 'date_id', COUNT_IF(date_id IS NULL), COUNT(*) FROM dd
    UNION ALL SELECT 'silver_dim_date', 'missing_percent', 'full_date', COUNT_IF(full_date IS NULL), COUNT(*) FROM dd
    UNION ALL SELECT 'silver_dim_date', 'invalid_percent', 'month', COUNT_IF(month IS NOT NULL AND month NOT BETWEEN 1 AND 12), COUNT(*) FROM dd
    UNION ALL SELECT 'silver_dim_date', 'invalid_percent', 'day', COUNT_IF(day IS NOT NULL AND day NOT BETWEEN 1 AND 31), COUNT(*) FROM dd
    UNION ALL SELECT 'silver_dim_payment_type', 'missing_percent', 'payment_type', COUNT_IF(payment_type IS NULL), COUNT(*) FROM pay
    UNION ALL SELECT 'silver_dim_payment_type', 'missing_percent', 'name', COUNT_IF(name IS NULL), COUNT(*) FROM pay
    UNION ALL SELECT 'silver_dim_location', 'missing_percent', 'locationid', COUNT_IF(locationid IS NULL), COUNT(*) FROM loc
    UNION ALL SELECT 'silver_dim_location', 'missing_percent', 'zonename', COUNT_IF(zonename IS NULL), COUNT(*) FROM loc
    UNION ALL SELECT 'silver_dim_location', 'missing_percent', 'borough', COUNT_IF(borough IS NULL), COUNT(*) FROM loc
    UNION ALL SELECT 'silver_dim_location', 'missing_percent', 'servicezone', COUNT_IF(servicezone IS NULL), COUNT(*) FROM loc
    UNION ALL SELECT 'silver_dim_location', 'missing_percent', 'affluencerating', COUNT_IF(affluencerating IS NULL), COUNT(*) FROM loc
)
SELECT dataset, metric, column_name, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * bad / n END AS value, 0.0 AS threshold, bad = 0 AS passed
FROM measured
