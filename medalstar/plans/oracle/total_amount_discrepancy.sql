-- Source totals against the sum of their eight parts, to the cent, per bronze table.
WITH parsed AS (
    SELECT dataset, CAST(replace(total_amount, ',', '.') AS DECIMAL(38, 2)) AS total,
           CAST(replace(fare_amount, ',', '.') AS DECIMAL(38, 2)) + CAST(replace(extra, ',', '.') AS DECIMAL(38, 2))
           + CAST(replace(mta_tax, ',', '.') AS DECIMAL(38, 2)) + CAST(replace(tip_amount, ',', '.') AS DECIMAL(38, 2))
           + CAST(replace(tolls_amount, ',', '.') AS DECIMAL(38, 2)) + CAST(replace(congestion_surcharge, ',', '.') AS DECIMAL(38, 2))
           + CAST(replace(improvement_surcharge, ',', '.') AS DECIMAL(38, 2)) + CAST(replace(airport_fee, ',', '.') AS DECIMAL(38, 2)) AS parts
    FROM (SELECT 'yellow' AS dataset, * FROM yellow UNION ALL BY NAME SELECT 'green' AS dataset, * FROM green)
    WHERE total_amount IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
      AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND congestion_surcharge IS NOT NULL
      AND improvement_surcharge IS NOT NULL AND airport_fee IS NOT NULL
)
SELECT dataset, CAST(COUNT(*) AS BIGINT) AS rows_checked, CAST(COUNT_IF(total <> parts) AS BIGINT) AS mismatched_rows,
       CAST(COALESCE(SUM(abs(total - parts)), 0) AS DECIMAL(38, 2)) AS abs_difference
FROM parsed GROUP BY dataset
