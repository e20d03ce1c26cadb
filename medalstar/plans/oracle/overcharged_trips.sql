-- Rides above their route's upper quartile plus three quartile distances.
WITH trips AS (SELECT * REPLACE (CAST(fare_amount AS DECIMAL(38, 2)) AS fare_amount) FROM {{_rides}}),
usual AS (
    SELECT pu, "do", rate, count(fare_amount) AS n, quantile_disc(fare_amount, 0.25) AS q1, quantile_disc(fare_amount, 0.5) AS q2,
           quantile_disc(fare_amount, 0.75) AS q3
    FROM trips GROUP BY ALL
)
SELECT taxi, pickup AS pickup_datetime, dropoff AS dropoff_datetime, CAST(t.pu AS BIGINT) AS pickup_location_id,
       CAST(t."do" AS BIGINT) AS dropoff_location_id, CAST(t.rate AS BIGINT) AS ratecode_id, trip_distance, fare_amount, q2 AS usual_fare, n AS route_trips
FROM trips t JOIN usual u ON t.pu = u.pu AND t."do" = u."do" AND t.rate IS NOT DISTINCT FROM u.rate
WHERE fare_amount > q3 + 3 * (q3 - q1)
