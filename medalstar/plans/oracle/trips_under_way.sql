-- Hours with trips under way: each trip in each of its hours, and trips counted at every pickup and hour start.
WITH trips AS (SELECT * FROM {{_rides}} WHERE dropoff > pickup),
hours AS (
    SELECT taxi, pickup, dropoff, unnest(generate_series(date_trunc('hour', pickup), dropoff - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
    FROM trips
),
parts AS (
    SELECT taxi, hour_start, greatest(pickup, hour_start) AS since, least(dropoff, hour_start + INTERVAL 1 HOUR) AS until FROM hours
),
moments AS (
    SELECT a.taxi, a.hour_start, a.since, count(*) AS n
    FROM (SELECT DISTINCT taxi, hour_start, since FROM parts) a
    JOIN parts b ON a.taxi = b.taxi AND a.hour_start = b.hour_start AND b.since <= a.since AND b.until > a.since
    GROUP BY ALL
)
SELECT taxi, hour_start, busy_hours, peak_trips
FROM (SELECT taxi, hour_start, sum(epoch_us(until) - epoch_us(since)) / 3.6e9 AS busy_hours FROM parts GROUP BY ALL)
JOIN (SELECT taxi, hour_start, max(n) AS peak_trips FROM moments GROUP BY ALL) USING (taxi, hour_start)
