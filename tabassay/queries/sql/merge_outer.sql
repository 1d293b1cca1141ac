-- Shipments beside accounts, with null keys matching and unmatched rows kept.
SELECT coalesce(s.account_id, a.account_id) AS account_id, shipment_id, s.market AS market_x, charge,
       a.market AS market_y, account_name, segment, credit_limit,
       CASE WHEN shipment_id IS NULL THEN 'right_only' WHEN a.is_there THEN 'both' ELSE 'left_only' END AS side
FROM shipments s
FULL JOIN (SELECT *, true AS is_there FROM accounts) a ON s.account_id IS NOT DISTINCT FROM a.account_id
