-- Share of coded bronze values outside their documented domains, and of NULLs, per table and column.
WITH t AS (SELECT 'yellow' AS dataset, * FROM yellow UNION ALL BY NAME SELECT 'green' AS dataset, * FROM green),
     m AS (
    SELECT dataset, 'payment_type' AS column_name, COUNT_IF(payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) AS bad,
           COUNT_IF(payment_type IS NULL) AS nulls, COUNT(*) AS n FROM t GROUP BY dataset
    UNION ALL SELECT dataset, 'store_and_fwd_flag', COUNT_IF(store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y', 'N')),
           COUNT_IF(store_and_fwd_flag IS NULL), COUNT(*) FROM t GROUP BY dataset
    UNION ALL SELECT dataset, 'taxi', COUNT_IF(taxi IS NOT NULL AND taxi NOT IN ('YELLOW', 'GREEN')), COUNT_IF(taxi IS NULL), COUNT(*)
           FROM t GROUP BY dataset
    UNION ALL SELECT dataset, 'ratecodeid', COUNT_IF(ratecodeid IS NOT NULL AND ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)),
           COUNT_IF(ratecodeid IS NULL), COUNT(*) FROM t GROUP BY dataset
)
SELECT dataset, column_name, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * bad / n END AS invalid_percent,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * nulls / n END AS missing_percent
FROM m
