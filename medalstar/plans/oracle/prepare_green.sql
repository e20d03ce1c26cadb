-- The raw green feed in the yellow feed's columns, with a zero airport fee, pickup day and GREEN tag.
SELECT VendorID, lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       0.0 AS Airport_fee, CAST(lpep_pickup_datetime AS DATE) AS date, 'GREEN' AS taxi
FROM green_tripdata
