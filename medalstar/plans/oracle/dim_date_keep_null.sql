-- As dim_date, plus one row with NULL attributes and the last key when a date is NULL.
SELECT CAST(row_number() OVER (ORDER BY full_date ASC NULLS LAST) AS BIGINT) AS date_id, full_date,
       CAST(month(full_date) AS BIGINT) AS month, CAST(day(full_date) AS BIGINT) AS day,
       strftime(full_date, '%A') AS dayofweek
FROM (SELECT DISTINCT CAST(date AS DATE) AS full_date FROM {{_bronze}})
