-- One row per shipment and numeric column, with missing values as null.
SELECT shipment_id, column_name, CASE WHEN isfinite(raw) THEN raw END AS x,
       column_name NOT IN ('pieces', 'tariff', 'is_late') AS is_double,
       is_double AND column_name NOT IN ('claim_amount', 'charge') AS is_measure
FROM shipments UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
    pieces, tariff, weight_kg, volume_l, distance_km, declared_value, hub_hours, temp_c, discount_pct, claim_amount,
    charge, is_late
))
