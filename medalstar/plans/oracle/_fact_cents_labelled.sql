-- Fact rows with their taxi type, day (amounts to the cent) attributes, payment label and pickup-zone labels.
SELECT f.*, t.taxi, d.full_date, d.dayofweek, p.name, l.borough, l.affluencerating, c.passenger_count
FROM {{fact_trips_cents}} f
JOIN {{dim_taxi}} t ON f.taxi_id = t.taxi_id
JOIN {{dim_date}} d ON f.date_id = d.date_id
JOIN {{dim_payment_type}} p ON f.payment_type = p.payment_type
JOIN {{dim_location}} l ON f.pickup_location_id = l.locationid
JOIN {{dim_passenger_count}} c ON f.passenger_count_id = c.passenger_count_id
