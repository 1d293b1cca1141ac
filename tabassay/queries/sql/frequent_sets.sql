-- The sets of up to four `items` (id, item) that at least 5% of `total` (transactions) hold.
WITH RECURSIVE common AS (
    SELECT id, item FROM items WHERE item IS NOT NULL
    QUALIFY 20 * count(*) OVER (PARTITION BY item) >= (SELECT transactions FROM total)
), subsets AS (
    SELECT id, [item] AS members FROM common
    UNION ALL
    SELECT id, list_append(members, item) FROM subsets JOIN common USING (id) WHERE item > members[-1] AND len(members) < 4
)
SELECT members, count(*) AS n, (SELECT transactions FROM total) AS transactions
FROM subsets GROUP BY members HAVING 20 * count(*) >= (SELECT transactions FROM total)
