-- Shipments with their accounts and those accounts' depots.
SELECT shipment_id, s.account_id, s.market, charge, segment, opened_on, a.depot_id, depot_name, docks, floor_m2
FROM shipments s
LEFT JOIN accounts a ON s.account_id IS NOT DISTINCT FROM a.account_id AND s.market IS NOT DISTINCT FROM a.market
LEFT JOIN depots d ON a.depot_id IS NOT DISTINCT FROM d.depot_id
