-- Rules among the binary columns of the bookings.
WITH items AS (
    SELECT booking_id AS id, item
    FROM (SELECT COLUMNS(*)::BIGINT FROM booking_addons) UNPIVOT (flag FOR item IN (COLUMNS(* EXCLUDE booking_id)))
    QUALIFY flag = 1 AND bool_and(flag IN (0, 1)) OVER (PARTITION BY item)
), total AS (SELECT count(*) AS transactions FROM booking_addons)
${rule_table}
