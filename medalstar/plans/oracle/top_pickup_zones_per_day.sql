-- The ten busiest pickup zones of each day; ties go to the smaller zone id.
SELECT full_date, rank, pickup_location_id, trips FROM (
    SELECT full_date, pickup_location_id, trips,
           CAST(row_number() OVER (PARTITION BY full_date ORDER BY trips DESC, pickup_location_id) AS INTEGER) AS rank
    FROM (SELECT full_date, pickup_location_id, CAST(COUNT(*) AS BIGINT) AS trips FROM {{_fact_labelled}} GROUP BY ALL)
) WHERE rank <= 10
