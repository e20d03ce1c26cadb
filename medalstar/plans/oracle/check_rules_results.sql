-- Every declared rule with the value measured on its table and its outcome.
WITH measured AS (
    SELECT dataset, metric, column_name, value FROM {{bronze_checks}} WHERE metric <> 'schema'
    UNION ALL SELECT dataset, metric, column_name, value FROM {{silver_checks}}
), present AS (
    SELECT r.rule_id, bool_and(c.column_name IS NOT NULL) AS ok
    FROM (SELECT rule_id, dataset, unnest(required_columns) AS col FROM check_rules WHERE metric = 'schema') r
    LEFT JOIN duckdb_columns() c ON c.table_name = r.dataset AND lower(c.column_name) = lower(r.col)
    GROUP BY r.rule_id
)
SELECT r.rule_id, r.suite, r.dataset, m.value,
       CASE WHEN r.metric = 'schema' THEN p.ok
            WHEN m.value IS NULL THEN FALSE
            WHEN r.comparison = '<' THEN m.value < r.threshold
            ELSE m.value = r.threshold END AS passed
FROM check_rules r
LEFT JOIN measured m ON r.metric <> 'schema' AND m.dataset = r.dataset AND m.metric = r.metric AND m.column_name = lower(r.column_name)
LEFT JOIN present p ON p.rule_id = r.rule_id
