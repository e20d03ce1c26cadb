-- Trips, totals and tips per payment label and taxi type.
SELECT taxi, name, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(38, 0)) AS total_amount,
       CAST(SUM(tip_amount) AS DECIMAL(38, 0)) AS tip_amount
FROM {{_fact_labelled}} GROUP BY taxi, name
