-- Pairwise-complete correlations, with the ten strongest of each sign ranked.
WITH numbers AS (${battery_numbers}),
pairs AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, 100 * a.place + b.place AS pair_no, count(a.x + b.x) AS n,
           CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
                THEN corr(a.x, b.x) END AS r
    FROM numbers a JOIN numbers b ON a.test_id = b.test_id AND a.place < b.place GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY sign(round(r, 4)) ORDER BY abs(round(r, 4)) DESC, pair_no) AS place
    FROM pairs
)
SELECT feature_1, feature_2, n, r AS correlation,
       CASE WHEN round(r, 4) != 0 AND place <= 10 THEN place::INT END AS top_rank
FROM placed
