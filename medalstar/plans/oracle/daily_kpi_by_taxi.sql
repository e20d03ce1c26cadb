-- Daily trips and sums per taxi type over the KPI table.
SELECT full_date, taxi, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(fare_amount) AS DECIMAL(38, 0)) AS fare_amount,
       CAST(SUM(total_amount) AS DECIMAL(38, 0)) AS total_amount, SUM(trip_distance) AS trip_distance,
       CAST(SUM(congestion_surcharge) AS DECIMAL(38, 0)) AS congestion_surcharge,
       CAST(SUM(improvement_surcharge) AS DECIMAL(38, 0)) AS improvement_surcharge
FROM {{gold_general_kpi}} GROUP BY full_date, taxi
