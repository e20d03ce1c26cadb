-- Quarantined bronze rows per table, pickup day and set of missing fields.
SELECT dataset, TRY_CAST(date AS DATE) AS day, missing_fields, CAST(COUNT(*) AS BIGINT) AS "rows"
FROM {{fact_quarantine}} GROUP BY ALL
