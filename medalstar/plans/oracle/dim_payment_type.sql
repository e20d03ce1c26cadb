-- Distinct non-null payment codes of both bronze tables with their labels.
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge (free ride)'
            WHEN 4 THEN 'Dispute (payment issue)' WHEN 5 THEN 'Account' WHEN 6 THEN 'Prepaid'
            WHEN 0 THEN 'Unknown or Fraud' ELSE 'Unknown' END AS name
FROM (SELECT DISTINCT CAST(payment_type AS BIGINT) AS payment_type FROM {{_bronze}} WHERE payment_type IS NOT NULL)
