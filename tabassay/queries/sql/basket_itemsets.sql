-- The products that are often bought together.
WITH items AS (SELECT DISTINCT basket_id AS id, product AS item FROM basket_lines),
total AS (SELECT count(DISTINCT basket_id) AS transactions FROM basket_lines)
${itemset_table}
