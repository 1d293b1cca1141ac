-- Booking times filled forward, then backward.
SELECT shipment_id, coalesce(earlier, later) AS filled_at,
       CASE WHEN booked_at IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS filled_from
FROM (
    SELECT *, last_value(booked_at IGNORE NULLS) OVER (ORDER BY shipment_id) AS earlier,
           last_value(booked_at IGNORE NULLS) OVER (ORDER BY shipment_id DESC) AS later
    FROM shipments
)
