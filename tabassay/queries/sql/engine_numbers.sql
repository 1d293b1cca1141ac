-- One row per engine check and measure, with missing values as null.
SELECT *, count(x) OVER (PARTITION BY check_id) = 5 AS is_complete
FROM (
    SELECT check_id, checked_at, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM engine_checks UNPIVOT INCLUDE NULLS (raw FOR column_name IN (rpm, oil_c, vibration, voltage, pressure))
)
