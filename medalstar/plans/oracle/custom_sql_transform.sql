-- Daily trips and fares to the cent per taxi tag over both bronze tables.
SELECT taxi, CAST(date AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(replace(fare_amount, ',', '.') AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS fare_total
FROM {{_bronze}} WHERE date IS NOT NULL AND fare_amount IS NOT NULL GROUP BY ALL
