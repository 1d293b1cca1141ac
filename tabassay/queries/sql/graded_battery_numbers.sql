-- The features of the battery tests that have all of them and a grade.
SELECT * FROM (${battery_numbers})
WHERE place <= 32 AND grade IS NOT NULL
QUALIFY count(x) OVER (PARTITION BY test_id) = 32
