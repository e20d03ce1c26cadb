-- Status and row count of each table of a whole run, following the two gates.
WITH gates AS (
    SELECT (SELECT status = 'success' FROM {{bronze_verdict}}) AS bronze_ok,
           (SELECT status = 'success' FROM {{silver_verdict}}) AS silver_ok
), tables AS (
    SELECT 'silver_dim_passenger_count' AS table_name, FALSE AS gold, (SELECT COUNT(*) FROM {{dim_passenger_count}}) AS n
    UNION ALL SELECT 'silver_dim_taxi', FALSE, (SELECT COUNT(*) FROM {{dim_taxi}})
    UNION ALL SELECT 'silver_dim_date', FALSE, (SELECT COUNT(*) FROM {{dim_date}})
    UNION ALL SELECT 'silver_dim_payment_type', FALSE, (SELECT COUNT(*) FROM {{dim_payment_type}})
    UNION ALL SELECT 'silver_dim_location', FALSE, (SELECT COUNT(*) FROM {{dim_location}})
    UNION ALL SELECT 'silver_fact_table', FALSE, (SELECT COUNT(*) FROM {{fact_trips}})
    UNION ALL SELECT 'gold_general_kpi', TRUE, (SELECT COUNT(*) FROM {{gold_general_kpi}})
    UNION ALL SELECT 'gold_map_analysis', TRUE, (SELECT COUNT(*) FROM {{gold_map_analysis}})
)
SELECT table_name,
       CASE WHEN NOT bronze_ok OR (gold AND NOT silver_ok) THEN 'skipped' ELSE 'written' END AS status,
       CASE WHEN NOT bronze_ok OR (gold AND NOT silver_ok) THEN NULL ELSE CAST(n AS BIGINT) END AS row_count,
       CASE WHEN NOT bronze_ok THEN 'failed_bronze' WHEN NOT silver_ok THEN 'failed_silver' ELSE 'success' END AS outcome
FROM tables, gates
