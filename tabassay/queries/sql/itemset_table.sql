-- Frequent sets as text, with their support.
SELECT array_to_string(members, ', ') AS itemset, len(members)::INT AS n_items, n, n / transactions AS support
FROM (${frequent_sets})
