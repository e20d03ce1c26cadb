-- Trips and revenue per vendor and day.
SELECT vendor_id, full_date, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(total_amount) AS DECIMAL(38, 0)) AS total_amount
FROM {{_fact_labelled}} GROUP BY vendor_id, full_date
