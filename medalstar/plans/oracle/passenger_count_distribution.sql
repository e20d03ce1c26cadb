-- Trips per passenger count and taxi type, with the share of that taxi type's trips.
SELECT taxi, passenger_count, trips, trips / SUM(trips) OVER (PARTITION BY taxi) AS share
FROM (SELECT taxi, passenger_count, CAST(COUNT(*) AS BIGINT) AS trips FROM {{_fact_labelled}} GROUP BY ALL)
