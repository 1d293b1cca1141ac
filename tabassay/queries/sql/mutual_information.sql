-- Mutual information between each feature's quantile bin and the grade.
WITH binned AS (
    SELECT feature, grade,
           20 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1) // count(*) OVER (PARTITION BY feature) AS bin
    FROM (${graded_battery_numbers})
), counts AS (
    SELECT feature, bin, count(*) AS n, sum(count(*)) OVER (PARTITION BY feature) AS total,
           sum(count(*)) OVER (PARTITION BY feature, bin) AS in_bin,
           sum(count(*)) OVER (PARTITION BY feature, grade) AS in_class
    FROM binned GROUP BY feature, bin, grade
)
SELECT feature, count(DISTINCT bin)::INT AS n_bins, sum(n / total * ln(n * total / (in_bin * in_class))) AS mutual_info
FROM counts GROUP BY feature
