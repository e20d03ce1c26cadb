-- Trips per distance band and taxi type.
SELECT taxi, band, CAST(COUNT(*) AS BIGINT) AS trips FROM (
    SELECT taxi, CASE WHEN trip_distance < 0 THEN '<0' WHEN trip_distance = 0 THEN '0' WHEN trip_distance <= 1 THEN '0-1'
                      WHEN trip_distance <= 2 THEN '1-2' WHEN trip_distance <= 5 THEN '2-5' WHEN trip_distance <= 10 THEN '5-10'
                      WHEN trip_distance <= 30 THEN '10-30' WHEN trip_distance <= 100 THEN '30-100' ELSE '100+' END AS band
    FROM {{_fact_labelled}}
) GROUP BY taxi, band
