-- Bronze rows the fact build drops, per table and required field, and in total ('*').
WITH t AS (SELECT 'yellow' AS dataset, * FROM yellow UNION ALL BY NAME SELECT 'green' AS dataset, * FROM green),
     counts AS (SELECT dataset, COUNT(*) AS total_rows, COUNT_IF("vendorid" IS NULL OR "ratecodeid" IS NULL OR "store_and_fwd_flag" IS NULL OR "trip_distance" IS NULL OR "tpep_pickup_datetime" IS NULL OR "tpep_dropoff_datetime" IS NULL OR "fare_amount" IS NULL OR "extra" IS NULL OR "mta_tax" IS NULL OR "tip_amount" IS NULL OR "tolls_amount" IS NULL OR "congestion_surcharge" IS NULL OR "improvement_surcharge" IS NULL OR "airport_fee" IS NULL OR "date" IS NULL OR "taxi" IS NULL OR "pulocationid" IS NULL OR "dolocationid" IS NULL OR "payment_type" IS NULL OR "passenger_count" IS NULL) AS "*", COUNT_IF("vendorid" IS NULL) AS "vendorid", COUNT_IF("ratecodeid" IS NULL) AS "ratecodeid", COUNT_IF("store_and_fwd_flag" IS NULL) AS "store_and_fwd_flag", COUNT_IF("trip_distance" IS NULL) AS "trip_distance", COUNT_IF("tpep_pickup_datetime" IS NULL) AS "tpep_pickup_datetime", COUNT_IF("tpep_dropoff_datetime" IS NULL) AS "tpep_dropoff_datetime", COUNT_IF("fare_amount" IS NULL) AS "fare_amount", COUNT_IF("extra" IS NULL) AS "extra", COUNT_IF("mta_tax" IS NULL) AS "mta_tax", COUNT_IF("tip_amount" IS NULL) AS "tip_amount", COUNT_IF("tolls_amount" IS NULL) AS "tolls_amount", COUNT_IF("congestion_surcharge" IS NULL) AS "congestion_surcharge", COUNT_IF("improvement_surcharge" IS NULL) AS "improvement_surcharge", COUNT_IF("airport_fee" IS NULL) AS "airport_fee", COUNT_IF("date" IS NULL) AS "date", COUNT_IF("taxi" IS NULL) AS "taxi", COUNT_IF("pulocationid" IS NULL) AS "pulocationid", COUNT_IF("dolocationid" IS NULL) AS "dolocationid", COUNT_IF("payment_type" IS NULL) AS "payment_type", COUNT_IF("passenger_count" IS NULL) AS "passenger_count" FROM t GROUP BY dataset)
SELECT dataset, column_name, CAST(dropped_rows AS BIGINT) AS dropped_rows, CAST(total_rows AS BIGINT) AS total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, total_rows)) INTO NAME column_name VALUE dropped_rows)
