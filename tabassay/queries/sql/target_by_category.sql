-- The charge within each category.
SELECT column_name, category, count(charge) AS n, avg(charge) AS mean, median(charge) AS median,
       stddev_samp(charge) AS std
FROM (${shipment_groups}) GROUP BY ALL
