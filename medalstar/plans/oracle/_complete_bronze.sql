-- Bronze rows of both tables with all 20 fields the fact requires.
SELECT * FROM {{_bronze}}
WHERE vendorid IS NOT NULL AND ratecodeid IS NOT NULL AND store_and_fwd_flag IS NOT NULL
  AND trip_distance IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL
  AND tolls_amount IS NOT NULL AND congestion_surcharge IS NOT NULL AND improvement_surcharge IS NOT NULL
  AND airport_fee IS NOT NULL AND date IS NOT NULL AND taxi IS NOT NULL AND pulocationid IS NOT NULL
  AND dolocationid IS NOT NULL AND payment_type IS NOT NULL AND passenger_count IS NOT NULL
