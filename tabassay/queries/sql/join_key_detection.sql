-- How well the values of each shared column match between two tables.
WITH sides AS (
    SELECT 'shipments' AS left_table, 'accounts' AS right_table, 'account_id' AS column_name,
           account_id::VARCHAR AS value, true AS is_left FROM shipments
    UNION ALL SELECT 'shipments', 'accounts', 'account_id', account_id::VARCHAR, false FROM accounts
    UNION ALL SELECT 'shipments', 'accounts', 'market', market, true FROM shipments
    UNION ALL SELECT 'shipments', 'accounts', 'market', market, false FROM accounts
    UNION ALL SELECT 'accounts', 'depots', 'depot_id', depot_id::VARCHAR, true FROM accounts
    UNION ALL SELECT 'accounts', 'depots', 'depot_id', depot_id::VARCHAR, false FROM depots
), counts AS (
    SELECT left_table, right_table, column_name, value,
           count(*) FILTER (is_left) AS in_left, count(*) FILTER (NOT is_left) AS in_right
    FROM sides GROUP BY ALL
)
SELECT left_table, right_table, column_name,
       count(value) FILTER (in_left > 0) AS left_distinct,
       count(value) FILTER (in_right > 0) AS right_distinct,
       count(value) FILTER (in_left > 0 AND in_right > 0) AS shared_distinct,
       shared_distinct / nullif(left_distinct, 0) AS containment,
       count(value) FILTER (in_right > 1) = 0 AS right_unique,
       sum(in_left * in_right)::BIGINT AS merged_rows
FROM counts GROUP BY left_table, right_table, column_name
