-- Thirty equal bins of every double column.
WITH numbers AS (SELECT * FROM (${shipment_numbers}) WHERE is_double AND x IS NOT NULL),
ranges AS (
    SELECT column_name, (min(x) = max(x))::INT / 2 AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM numbers GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor((x - lo) / (hi - lo) * 30), 29)::INT AS bin, count(*) AS size
    FROM numbers JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, lo + bin * (hi - lo) / 30 AS lower_edge, lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
       coalesce(size, 0) AS n
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
