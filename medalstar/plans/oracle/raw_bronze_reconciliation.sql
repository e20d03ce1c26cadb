-- Rows and cent totals of both sides per feed and pickup day, and their differences.
WITH raw AS (
    SELECT dataset, day, COUNT(*) AS n, SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 2))) AS total
    FROM (SELECT 'yellow' AS dataset, CAST(tpep_pickup_datetime AS DATE) AS day, total_amount FROM yellow_tripdata
          UNION ALL SELECT 'green', CAST(lpep_pickup_datetime AS DATE), total_amount FROM green_tripdata)
    GROUP BY ALL
), bronze AS (
    SELECT dataset, day, COUNT(*) AS n, SUM(CAST(replace(total_amount, ',', '.') AS DECIMAL(38, 2))) AS total
    FROM (SELECT 'yellow' AS dataset, CAST(tpep_pickup_datetime AS DATE) AS day, total_amount FROM yellow
          UNION ALL SELECT 'green', CAST(tpep_pickup_datetime AS DATE), total_amount FROM green)
    GROUP BY ALL
)
SELECT coalesce(r.dataset, b.dataset) AS dataset, coalesce(r.day, b.day) AS day,
       coalesce(r.n, 0) AS raw_rows, coalesce(b.n, 0) AS bronze_rows, coalesce(b.n, 0) - coalesce(r.n, 0) AS row_difference,
       coalesce(r.total, 0) AS raw_total, coalesce(b.total, 0) AS bronze_total,
       coalesce(b.total, 0) - coalesce(r.total, 0) AS total_difference
FROM raw r FULL JOIN bronze b ON r.dataset = b.dataset AND r.day IS NOT DISTINCT FROM b.day
