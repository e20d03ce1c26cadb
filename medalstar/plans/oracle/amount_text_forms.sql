-- Non-null bronze amount texts per table, column and written form.
SELECT dataset, column_name,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)[eE][+-]?[0-9]+') THEN 'scientific'
            WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'whole'
            WHEN regexp_full_match(t, '[+-]?[0-9]+,[0-9]{1,2}') THEN 'comma'
            WHEN regexp_full_match(t, '[+-]?[0-9]+\.[0-9]{1,2}') THEN 'point'
            WHEN regexp_full_match(t, '[+-]?[0-9]+[,.][0-9]{3,}') THEN 'long_fraction'
            ELSE 'other' END AS text_form,
       CAST(COUNT(*) AS BIGINT) AS "rows"
FROM (UNPIVOT (SELECT 'yellow' AS dataset, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                      total_amount, congestion_surcharge, airport_fee FROM yellow
               UNION ALL
               SELECT 'green', fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                      total_amount, congestion_surcharge, airport_fee FROM green)
      ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE t)
GROUP BY ALL
