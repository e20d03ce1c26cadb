-- As dim_location, plus one row for a NULL zone id when any id is NULL.
SELECT * FROM {{_location_labels}}
