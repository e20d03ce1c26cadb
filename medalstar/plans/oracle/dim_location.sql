-- Distinct non-null pickup and drop-off zone ids with four range-based labels.
SELECT * FROM {{_location_labels}} WHERE locationid IS NOT NULL
