-- Distinct calendar days of the date text of both bronze tables, with month, day and weekday.
SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
       CAST(month(full_date) AS BIGINT) AS month, CAST(day(full_date) AS BIGINT) AS day,
       strftime(full_date, '%A') AS dayofweek
FROM (SELECT DISTINCT CAST(date AS DATE) AS full_date FROM {{_bronze}} WHERE date IS NOT NULL)
