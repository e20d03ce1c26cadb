-- One verdict over all 57 bronze and silver checks.
SELECT 'check_all' AS test, CASE WHEN failed = 0 THEN 'success' ELSE 'failed' END AS status, failed AS result
FROM (SELECT CAST(COUNT_IF(NOT passed) AS BIGINT) AS failed
      FROM (SELECT passed FROM {{bronze_checks}} UNION ALL SELECT passed FROM {{silver_checks}}))
