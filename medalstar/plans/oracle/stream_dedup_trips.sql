-- One row per distinct row of each bronze table.
SELECT DISTINCT 'yellow' AS dataset, * FROM yellow
UNION ALL
SELECT DISTINCT 'green' AS dataset, * FROM green
