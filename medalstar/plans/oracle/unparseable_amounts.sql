-- Bronze amount texts that do not read as numbers of at most 38 whole digits, per table, column and text.
SELECT dataset, column_name, raw_text, CAST(COUNT(*) AS BIGINT) AS rows FROM (
    UNPIVOT (SELECT 'yellow' AS dataset, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                    total_amount, congestion_surcharge, airport_fee FROM yellow
             UNION ALL
             SELECT 'green', fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                    total_amount, congestion_surcharge, airport_fee FROM green)
    ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE raw_text
) WHERE NOT regexp_full_match(trim(replace(raw_text, ',', '.'), E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
   OR abs(TRY_CAST(replace(raw_text, ',', '.') AS DOUBLE)) >= 1e38
GROUP BY ALL
