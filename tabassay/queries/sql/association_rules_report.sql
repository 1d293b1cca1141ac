-- Rules among the shipments' texts and categories.
WITH items AS (
    SELECT shipment_id AS id, column_name || '=' || category AS item FROM (${shipment_categories})
    UNION ALL
    SELECT shipment_id, name || '=' || text FROM shipments UNPIVOT (text FOR name IN (tracking_code, promised_on, remarks))
), total AS (SELECT count(*) AS transactions FROM shipments)
${rule_table}
