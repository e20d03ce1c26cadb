-- Fact trips with the values of all their dimensions and the zone labels of both ends.
SELECT d.full_date, d.dayofweek, t.taxi, c.passenger_count, p.name AS payment_name,
       f.pickup_location_id, a.zonename AS pickup_zonename, a.borough AS pickup_borough,
       a.servicezone AS pickup_servicezone, a.affluencerating AS pickup_affluencerating,
       f.dropoff_location_id, b.zonename AS dropoff_zonename, b.borough AS dropoff_borough,
       b.servicezone AS dropoff_servicezone, b.affluencerating AS dropoff_affluencerating,
       f.pickup_datetime, f.dropoff_datetime, f.trip_distance, f.fare_amount, f.tip_amount, f.total_amount
FROM {{fact_trips}} f
JOIN {{dim_date}} d ON f.date_id = d.date_id
JOIN {{dim_taxi}} t ON f.taxi_id = t.taxi_id
JOIN {{dim_passenger_count}} c ON f.passenger_count_id = c.passenger_count_id
JOIN {{dim_payment_type}} p ON f.payment_type = p.payment_type
JOIN {{dim_location}} a ON f.pickup_location_id = a.locationid
JOIN {{dim_location}} b ON f.dropoff_location_id = b.locationid
