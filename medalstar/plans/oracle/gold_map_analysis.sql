-- Fact trips with day and pickup-zone labels, paired with every taxi type.
SELECT d.full_date, t.taxi, f.trip_distance, f.pickup_location_id, f.dropoff_location_id, l.zonename, l.borough, l.affluencerating
FROM {{fact_trips}} f JOIN {{dim_date}} d ON f.date_id = d.date_id
JOIN {{dim_location}} l ON f.pickup_location_id = l.locationid
CROSS JOIN {{dim_taxi}} t
