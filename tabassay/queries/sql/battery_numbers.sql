-- One row per battery test and measurement, with missing values as null. Capacity is measurement 33.
SELECT test_id, grade, feature, coalesce(try_cast(feature[2:] AS INT), 33) AS place,
       CASE WHEN isfinite(raw) THEN raw END AS x
FROM battery_tests UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (test_id, grade))))
