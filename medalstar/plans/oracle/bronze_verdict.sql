-- One verdict over the 42 bronze checks.
SELECT 'check_bronze' AS test, CASE WHEN failed = 0 THEN 'success' ELSE 'failed' END AS status, failed AS result
FROM (SELECT CAST(COUNT_IF(NOT passed) AS BIGINT) AS failed FROM {{bronze_checks}})
