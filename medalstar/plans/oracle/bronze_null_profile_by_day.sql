-- NULL rate of every bronze column per table and pickup day read from the date text.
WITH per_day AS (
    SELECT 'yellow' AS dataset, CAST(date AS DATE) AS day, COUNT(*) AS "rows", COUNT_IF(COLUMNS(y.*) IS NULL) AS '\0'
    FROM yellow y GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'green' AS dataset, CAST(date AS DATE) AS day, COUNT(*) AS "rows", COUNT_IF(COLUMNS(g.*) IS NULL) AS '\0'
    FROM green g GROUP BY ALL
)
SELECT dataset, day, column_name, CAST("rows" AS BIGINT) AS "rows", 100.0 * nulls / "rows" AS missing_percent
FROM (UNPIVOT per_day ON COLUMNS(* EXCLUDE (dataset, day, "rows")) INTO NAME column_name VALUE nulls)
