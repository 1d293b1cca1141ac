-- One-way F statistics and variances of the features.
WITH classes AS (
    SELECT feature, count(*) AS n, avg(x) AS mean, var_pop(x) AS within,
           sum(sum(x)) OVER (PARTITION BY feature) / sum(count(*)) OVER (PARTITION BY feature) AS overall
    FROM (${graded_battery_numbers}) GROUP BY feature, grade
), scores AS (
    SELECT feature,
           coalesce(sum(n * (mean - overall) ^ 2) * (sum(n) - count(*)) / nullif(sum(n * within) * (count(*) - 1), 0), 0)
               AS f_score,
           sum(n * (within + (mean - overall) ^ 2)) / sum(n) AS variance
    FROM classes GROUP BY feature
)
SELECT *, rank <= 16 AS by_f_score, variance > 0.01 AS by_variance
FROM (SELECT *, (row_number() OVER (ORDER BY f_score DESC, feature))::INT AS rank FROM scores)
