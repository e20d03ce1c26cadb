-- Pickup zones ranked by revenue within their borough, equal totals sharing a rank.
SELECT borough, pickup_location_id, trips, total_amount,
       CAST(dense_rank() OVER (PARTITION BY borough ORDER BY total_amount DESC) AS INTEGER) AS revenue_rank
FROM (SELECT borough, pickup_location_id, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(38, 0)) AS total_amount
      FROM {{_fact_labelled}} GROUP BY ALL)
