-- Mean capacity on a grid over the first 30 pairs of the ten measurements with the highest variance.
WITH numbers AS (${battery_numbers}),
widest AS (
    SELECT feature, min(x) AS lo, max(x) AS hi, row_number() OVER (ORDER BY var_samp(x) DESC NULLS LAST, feature) AS rank
    FROM numbers WHERE place <= 32 GROUP BY feature QUALIFY rank <= 10
), pairs AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2 FROM widest a JOIN widest b ON a.rank < b.rank
    ORDER BY a.rank, b.rank LIMIT 30
), bins AS (
    SELECT test_id, feature, least(floor((x - lo) / coalesce(nullif(hi - lo, 0), 1) * 10), 9)::INT AS bin
    FROM numbers JOIN widest USING (feature) WHERE x IS NOT NULL
)
SELECT feature_1, feature_2, a.bin AS bin_1, b.bin AS bin_2, count(*) AS n, avg(capacity) AS mean_target
FROM pairs
JOIN bins a ON a.feature = feature_1
JOIN bins b ON b.feature = feature_2 AND b.test_id = a.test_id
JOIN battery_tests t ON t.test_id = a.test_id AND isfinite(capacity)
GROUP BY ALL
