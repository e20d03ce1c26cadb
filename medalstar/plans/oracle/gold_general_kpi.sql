-- Each fact trip's day, taxi type, fare, total, distance and two surcharges.
SELECT d.full_date, t.taxi, f.fare_amount, f.total_amount, f.trip_distance, f.congestion_surcharge, f.improvement_surcharge
FROM {{fact_trips}} f JOIN {{dim_date}} d ON f.date_id = d.date_id JOIN {{dim_taxi}} t ON f.taxi_id = t.taxi_id
