-- Bronze rows appearing at least twice in one table, with their number of copies.
SELECT 'yellow' AS dataset, *, CAST(COUNT(*) AS BIGINT) AS copies FROM yellow GROUP BY ALL HAVING COUNT(*) >= 2
UNION ALL
SELECT 'green' AS dataset, *, CAST(COUNT(*) AS BIGINT) AS copies FROM green GROUP BY ALL HAVING COUNT(*) >= 2
