-- Each day's split of KPI rows between green and yellow.
SELECT full_date, CAST(COUNT(*) AS BIGINT) AS trips, CAST(COUNT_IF(taxi = 'GREEN') AS BIGINT) AS green_trips,
       COUNT_IF(taxi = 'GREEN') / COUNT(*) AS green_share
FROM {{gold_general_kpi}} GROUP BY full_date
