-- NULL counts and rates of every bronze column over all rows of each table.
WITH counts AS (
    SELECT 'yellow' AS dataset, COUNT(*) AS "rows", COUNT_IF(COLUMNS(y.*) IS NULL) AS '\0' FROM yellow y
    UNION ALL BY NAME
    SELECT 'green' AS dataset, COUNT(*) AS "rows", COUNT_IF(COLUMNS(g.*) IS NULL) AS '\0' FROM green g
)
SELECT dataset, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(null_rows AS BIGINT) AS null_rows,
       CASE WHEN "rows" = 0 THEN 0.0 ELSE 100.0 * null_rows / "rows" END AS missing_percent
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, "rows")) INTO NAME column_name VALUE null_rows)
