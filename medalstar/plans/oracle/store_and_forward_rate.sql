-- How often each vendor's trips were stored before sending, per taxi type.
SELECT taxi, vendor_id, CAST(COUNT(*) AS BIGINT) AS trips, CAST(COUNT_IF(store_and_fwd_flag = 'Y') AS BIGINT) AS stored_trips,
       COUNT_IF(store_and_fwd_flag = 'Y') / COUNT(*) AS rate
FROM {{_fact_labelled}} GROUP BY taxi, vendor_id
