-- Share of each day's trips that paid an airport fee, per taxi type.
SELECT full_date, taxi, CAST(COUNT(*) AS BIGINT) AS trips, CAST(COUNT_IF(airport_fee > 0) AS BIGINT) AS airport_trips,
       COUNT_IF(airport_fee > 0) / COUNT(*) AS share
FROM {{_fact_cents_labelled}} GROUP BY full_date, taxi
