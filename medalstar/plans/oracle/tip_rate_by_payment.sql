-- Tip as a share of fare per payment label and taxi type, to the cent.
SELECT taxi, name, trips, fare_amount, tip_amount,
       CASE WHEN fare_amount = 0 THEN NULL ELSE CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) END AS tip_rate
FROM (SELECT taxi, name, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(fare_amount) AS DECIMAL(38, 2)) AS fare_amount,
             CAST(SUM(tip_amount) AS DECIMAL(38, 2)) AS tip_amount
      FROM {{_fact_cents_labelled}} GROUP BY ALL)
