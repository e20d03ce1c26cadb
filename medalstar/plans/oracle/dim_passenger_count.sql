-- Distinct non-null passenger counts of both bronze tables, numbered in ascending order.
SELECT CAST(row_number() OVER (ORDER BY passenger_count) AS BIGINT) AS passenger_count_id, passenger_count
FROM (SELECT DISTINCT CAST(passenger_count AS BIGINT) AS passenger_count FROM {{_bronze}} WHERE passenger_count IS NOT NULL)
