-- Trip fact: complete bronze trips with dimension keys, whole-unit amounts (halves away from zero) and a recomputed total.
WITH parsed AS (
    SELECT CAST(vendorid AS BIGINT) AS vendor_id, CAST(ratecodeid AS BIGINT) AS ratecode_id, store_and_fwd_flag,
           CAST(date AS DATE) AS day, taxi, CAST(pulocationid AS BIGINT) AS pickup_location_id,
           CAST(dolocationid AS BIGINT) AS dropoff_location_id, CAST(payment_type AS BIGINT) AS payment_type,
           CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           CAST(replace(fare_amount, ',', '.') AS DECIMAL(38, 0)) AS fare_amount,
           CAST(replace(extra, ',', '.') AS DECIMAL(38, 0)) AS extra,
           CAST(replace(mta_tax, ',', '.') AS DECIMAL(38, 0)) AS mta_tax,
           CAST(replace(tip_amount, ',', '.') AS DECIMAL(38, 0)) AS tip_amount,
           CAST(replace(tolls_amount, ',', '.') AS DECIMAL(38, 0)) AS tolls_amount,
           CAST(replace(congestion_surcharge, ',', '.') AS DECIMAL(38, 0)) AS congestion_surcharge,
           CAST(replace(improvement_surcharge, ',', '.') AS DECIMAL(38, 0)) AS improvement_surcharge,
           CAST(replace(airport_fee, ',', '.') AS DECIMAL(38, 0)) AS airport_fee
    FROM {{_complete_bronze}}
)
SELECT p.vendor_id, p.ratecode_id, p.store_and_fwd_flag, d.date_id, t.taxi_id, p.pickup_location_id,
       p.dropoff_location_id, p.payment_type, c.passenger_count_id, p.trip_distance, p.pickup_datetime,
       p.dropoff_datetime, p.fare_amount, p.extra, p.mta_tax, p.tip_amount, p.tolls_amount,
       p.congestion_surcharge, p.improvement_surcharge, p.airport_fee,
       CAST(p.fare_amount + p.extra + p.mta_tax + p.tip_amount + p.tolls_amount + p.congestion_surcharge
            + p.improvement_surcharge + p.airport_fee AS DECIMAL(38, 0)) AS total_amount
FROM parsed p
JOIN {{dim_date}} d ON p.day = d.full_date
JOIN {{dim_taxi}} t ON p.taxi = t.taxi
JOIN {{dim_passenger_count}} c ON p.passenger_count = c.passenger_count
