-- One row per shipment and categorical column, with the value as text and, for integers, as a number.
SELECT shipment_id, charge, outcome AS class_name, column_name, category,
       CASE WHEN column_name IN ('pieces', 'tariff', 'is_late') THEN category::INT END AS number
FROM (
    SELECT shipment_id, CASE WHEN isfinite(charge) THEN charge END AS charge, outcome,
           unnest(['market', 'service', 'lane', 'pieces', 'tariff', 'fragile', 'insured', 'is_late', 'outcome'])
               AS column_name,
           unnest([market, service, lane, pieces::VARCHAR, tariff::VARCHAR,
                   CASE WHEN fragile THEN 'True' WHEN NOT fragile THEN 'False' END,
                   insured, is_late::VARCHAR, outcome]) AS category
    FROM shipments
)
