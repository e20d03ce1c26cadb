-- Refund trips (negative fare or total) per day and taxi type, to the cent.
SELECT full_date, taxi, CAST(COUNT(*) AS BIGINT) AS refund_trips, CAST(SUM(total_amount) AS DECIMAL(38, 2)) AS refund_total
FROM {{_fact_cents_labelled}} WHERE fare_amount < 0 OR total_amount < 0 GROUP BY full_date, taxi
