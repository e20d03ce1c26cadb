-- Daily trip duration figures in minutes per taxi type, negative durations included.
SELECT full_date, taxi, CAST(COUNT(*) AS BIGINT) AS trips, AVG(m) AS avg_minutes, MIN(m) AS min_minutes, MAX(m) AS max_minutes,
       CAST(COUNT_IF(m < 0) AS BIGINT) AS negative_trips
FROM (SELECT full_date, taxi, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS m FROM {{_fact_labelled}})
GROUP BY full_date, taxi
