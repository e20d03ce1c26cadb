-- Complete bronze trips and their whole-unit totals per pickup day and taxi type.
SELECT CAST(date AS DATE) AS day, taxi, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(total_amount) AS DECIMAL(38, 0)) AS total_amount
FROM (SELECT date, taxi,
             CAST(replace(fare_amount, ',', '.') AS DECIMAL(38, 0)) + CAST(replace(extra, ',', '.') AS DECIMAL(38, 0))
             + CAST(replace(mta_tax, ',', '.') AS DECIMAL(38, 0)) + CAST(replace(tip_amount, ',', '.') AS DECIMAL(38, 0))
             + CAST(replace(tolls_amount, ',', '.') AS DECIMAL(38, 0)) + CAST(replace(congestion_surcharge, ',', '.') AS DECIMAL(38, 0))
             + CAST(replace(improvement_surcharge, ',', '.') AS DECIMAL(38, 0)) + CAST(replace(airport_fee, ',', '.') AS DECIMAL(38, 0)) AS total_amount
      FROM {{_complete_bronze}})
GROUP BY ALL
