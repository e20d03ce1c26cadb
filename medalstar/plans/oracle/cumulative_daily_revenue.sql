-- Month-to-date totals per taxi type over the daily rows.
SELECT full_date, taxi, total_amount,
       CAST(SUM(total_amount) OVER (PARTITION BY taxi ORDER BY full_date) AS DECIMAL(38, 0)) AS cumulative_total,
       CAST(SUM(trips) OVER (PARTITION BY taxi ORDER BY full_date) AS BIGINT) AS cumulative_trips
FROM {{daily_kpi_by_taxi}}
