-- Both bronze tables stacked, repeats kept.
SELECT * FROM yellow UNION ALL BY NAME SELECT * FROM green
