-- Trips, revenue and tips per pickup-zone affluence rating and taxi type.
SELECT affluencerating, taxi, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(38, 0)) AS total_amount,
       CAST(SUM(tip_amount) AS DECIMAL(38, 0)) AS tip_amount
FROM {{_fact_labelled}} GROUP BY affluencerating, taxi
