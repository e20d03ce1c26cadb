-- Zone ids of both bronze tables (pickups and drop-offs, NULL included) with their labels.
SELECT locationid,
       CASE WHEN locationid BETWEEN 1 AND 100 THEN 'Downtown Manhattan' WHEN locationid BETWEEN 101 AND 200 THEN 'Brooklyn Residential'
            WHEN locationid BETWEEN 201 AND 250 THEN 'Queens Commercial' WHEN locationid BETWEEN 251 AND 300 THEN 'Bronx Suburban'
            ELSE 'Other Zone' END AS zonename,
       CASE WHEN locationid BETWEEN 1 AND 100 THEN 'Manhattan' WHEN locationid BETWEEN 101 AND 200 THEN 'Brooklyn'
            WHEN locationid BETWEEN 201 AND 250 THEN 'Queens' WHEN locationid BETWEEN 251 AND 300 THEN 'Bronx'
            ELSE 'Unknown' END AS borough,
       CASE WHEN locationid IN (1, 50, 100) THEN 'Airport' WHEN locationid BETWEEN 1 AND 100 THEN 'Business'
            WHEN locationid BETWEEN 101 AND 200 THEN 'Residential' WHEN locationid BETWEEN 201 AND 250 THEN 'Commercial'
            ELSE 'Other' END AS servicezone,
       CASE WHEN locationid BETWEEN 1 AND 50 THEN 'High' WHEN locationid BETWEEN 51 AND 150 THEN 'Medium'
            WHEN locationid BETWEEN 151 AND 250 THEN 'Low' ELSE 'Unknown' END AS affluencerating
FROM (SELECT CAST(pulocationid AS BIGINT) AS locationid FROM {{_bronze}}
      UNION SELECT CAST(dolocationid AS BIGINT) FROM {{_bronze}})
