-- Row and column counts of the four trip tables.
SELECT t.table_name, t.row_count, CAST(COUNT(*) AS BIGINT) AS column_count FROM (
    SELECT 'yellow_tripdata' AS table_name, (SELECT COUNT(*) FROM yellow_tripdata) AS row_count
    UNION ALL SELECT 'green_tripdata', (SELECT COUNT(*) FROM green_tripdata)
    UNION ALL SELECT 'yellow', (SELECT COUNT(*) FROM yellow)
    UNION ALL SELECT 'green', (SELECT COUNT(*) FROM green)
) t JOIN duckdb_columns() c ON c.table_name = t.table_name GROUP BY t.table_name, t.row_count
