-- NULL count and rate of every column of both raw feeds (NaN is not NULL).
WITH y AS (UNPIVOT (SELECT COUNT_IF(COLUMNS(*) IS NULL) AS '\0' FROM yellow_tripdata) ON COLUMNS(*) INTO NAME column_name VALUE null_rows),
     g AS (UNPIVOT (SELECT COUNT_IF(COLUMNS(*) IS NULL) AS '\0' FROM green_tripdata) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
SELECT 'yellow' AS dataset, column_name, CAST(null_rows AS BIGINT) AS null_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * null_rows / n END AS missing_percent
FROM y, (SELECT COUNT(*) AS n FROM yellow_tripdata)
UNION ALL
SELECT 'green', column_name, CAST(null_rows AS BIGINT), CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * null_rows / n END
FROM g, (SELECT COUNT(*) AS n FROM green_tripdata)
