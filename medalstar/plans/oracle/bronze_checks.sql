-- The bronze suite on both bronze tables: 20 required columns exist, each under 10% NULL.
WITH counts AS (
    SELECT 'yellow' AS dataset, COUNT(*) AS n, COUNT_IF("date" IS NULL) AS "date", COUNT_IF("taxi" IS NULL) AS "taxi", COUNT_IF("extra" IS NULL) AS "extra", COUNT_IF("mta_tax" IS NULL) AS "mta_tax", COUNT_IF("vendorid" IS NULL) AS "vendorid", COUNT_IF("ratecodeid" IS NULL) AS "ratecodeid", COUNT_IF("tip_amount" IS NULL) AS "tip_amount", COUNT_IF("airport_fee" IS NULL) AS "airport_fee", COUNT_IF("fare_amount" IS NULL) AS "fare_amount", COUNT_IF("dolocationid" IS NULL) AS "dolocationid", COUNT_IF("pulocationid" IS NULL) AS "pulocationid", COUNT_IF("payment_type" IS NULL) AS "payment_type", COUNT_IF("tolls_amount" IS NULL) AS "tolls_amount", COUNT_IF("trip_distance" IS NULL) AS "trip_distance", COUNT_IF("passenger_count" IS NULL) AS "passenger_count", COUNT_IF("store_and_fwd_flag" IS NULL) AS "store_and_fwd_flag", COUNT_IF("congestion_surcharge" IS NULL) AS "congestion_surcharge", COUNT_IF("tpep_pickup_datetime" IS NULL) AS "tpep_pickup_datetime", COUNT_IF("improvement_surcharge" IS NULL) AS "improvement_surcharge", COUNT_IF("tpep_dropoff_datetime" IS NULL) AS "tpep_dropoff_datetime" FROM yellow
    UNION ALL
    SELECT 'green' AS dataset, COUNT(*) AS n, COUNT_IF("date" IS NULL) AS "date", COUNT_IF("taxi" IS NULL) AS "taxi", COUNT_IF("extra" IS NULL) AS "extra", COUNT_IF("mta_tax" IS NULL) AS "mta_tax", COUNT_IF("vendorid" IS NULL) AS "vendorid", COUNT_IF("ratecodeid" IS NULL) AS "ratecodeid", COUNT_IF("tip_amount" IS NULL) AS "tip_amount", COUNT_IF("airport_fee" IS NULL) AS "airport_fee", COUNT_IF("fare_amount" IS NULL) AS "fare_amount", COUNT_IF("dolocationid" IS NULL) AS "dolocationid", COUNT_IF("pulocationid" IS NULL) AS "pulocationid", COUNT_IF("payment_type" IS NULL) AS "payment_type", COUNT_IF("tolls_amount" IS NULL) AS "tolls_amount", COUNT_IF("trip_distance" IS NULL) AS "trip_distance", COUNT_IF("passenger_count" IS NULL) AS "passenger_count", COUNT_IF("store_and_fwd_flag" IS NULL) AS "store_and_fwd_flag", COUNT_IF("congestion_surcharge" IS NULL) AS "congestion_surcharge", COUNT_IF("tpep_pickup_datetime" IS NULL) AS "tpep_pickup_datetime", COUNT_IF("improvement_surcharge" IS NULL) AS "improvement_surcharge", COUNT_IF("tpep_dropoff_datetime" IS NULL) AS "tpep_dropoff_datetime" FROM green
), long AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, n)) INTO NAME column_name VALUE nulls
), present AS (
    SELECT t.dataset, COUNT(c.column_name) = 20 AS ok
    FROM (VALUES ('yellow'), ('green')) t(dataset)
    LEFT JOIN duckdb_columns() c ON c.table_name = t.dataset AND lower(c.column_name) IN ('date', 'taxi', 'extra', 'mta_tax', 'vendorid', 'ratecodeid', 'tip_amount', 'airport_fee', 'fare_amount', 'dolocationid', 'pulocationid', 'payment_type', 'tolls_amount', 'trip_distance', 'passenger_count', 'store_and_fwd_flag', 'congestion_surcharge', 'tpep_pickup_datetime', 'improvement_surcharge', 'tpep_dropoff_datetime')
    GROUP BY t.dataset
)
SELECT dataset, 'missing_percent' AS metric, column_name,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * nulls / n END AS value, 10.0 AS threshold,
       CASE WHEN n = 0 THEN TRUE ELSE nulls * 100 < 10 * n END AS passed
FROM long
UNION ALL
SELECT dataset, 'schema', NULL, NULL, NULL, ok FROM present
