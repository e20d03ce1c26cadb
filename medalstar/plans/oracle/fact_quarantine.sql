-- Bronze rows lacking a required field, unchanged, with the NULL required fields in order.
WITH tagged AS (
    SELECT 'yellow' AS dataset, * FROM yellow UNION ALL BY NAME SELECT 'green' AS dataset, * FROM green
)
SELECT dataset, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, date, taxi,
       list_filter([
           CASE WHEN vendorid IS NULL THEN 'vendorid' END, CASE WHEN ratecodeid IS NULL THEN 'ratecodeid' END,
           CASE WHEN store_and_fwd_flag IS NULL THEN 'store_and_fwd_flag' END,
           CASE WHEN trip_distance IS NULL THEN 'trip_distance' END,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
           CASE WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
           CASE WHEN fare_amount IS NULL THEN 'fare_amount' END, CASE WHEN extra IS NULL THEN 'extra' END,
           CASE WHEN mta_tax IS NULL THEN 'mta_tax' END, CASE WHEN tip_amount IS NULL THEN 'tip_amount' END,
           CASE WHEN tolls_amount IS NULL THEN 'tolls_amount' END,
           CASE WHEN congestion_surcharge IS NULL THEN 'congestion_surcharge' END,
           CASE WHEN improvement_surcharge IS NULL THEN 'improvement_surcharge' END,
           CASE WHEN airport_fee IS NULL THEN 'airport_fee' END, CASE WHEN date IS NULL THEN 'date' END,
           CASE WHEN taxi IS NULL THEN 'taxi' END, CASE WHEN pulocationid IS NULL THEN 'pulocationid' END,
           CASE WHEN dolocationid IS NULL THEN 'dolocationid' END,
           CASE WHEN payment_type IS NULL THEN 'payment_type' END,
           CASE WHEN passenger_count IS NULL THEN 'passenger_count' END
       ], lambda x: x IS NOT NULL) AS missing_fields
FROM tagged
WHERE len(missing_fields) > 0
