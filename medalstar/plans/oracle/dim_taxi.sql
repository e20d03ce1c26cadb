-- Distinct taxi tags of both bronze tables, NULL included, numbered ascending with NULL last.
SELECT CAST(row_number() OVER (ORDER BY taxi ASC NULLS LAST) AS BIGINT) AS taxi_id, taxi
FROM (SELECT DISTINCT taxi FROM {{_bronze}})
