-- Change in trips from the previous day with trips, per taxi type.
SELECT full_date, taxi, trips, LAG(trips) OVER (PARTITION BY taxi ORDER BY full_date) AS previous_trips,
       trips - LAG(trips) OVER (PARTITION BY taxi ORDER BY full_date) AS change
FROM {{daily_kpi_by_taxi}}
