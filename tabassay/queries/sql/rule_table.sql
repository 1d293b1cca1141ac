-- The splits of frequent sets with a confidence of 0.3 and a lift of 1 or more.
SELECT * FROM (
    WITH frequent AS (${frequent_sets})
    SELECT array_to_string(a.members, ', ') AS antecedent, array_to_string(c.members, ', ') AS consequent,
           a.n / s.transactions AS antecedent_support, c.n / s.transactions AS consequent_support,
           s.n / s.transactions AS support, s.n / a.n AS confidence, confidence / consequent_support AS lift,
           support - antecedent_support * consequent_support AS leverage,
           (1 - consequent_support) / nullif(1 - confidence, 0) AS conviction
    FROM frequent s
    JOIN frequent a ON list_has_all(s.members, a.members)
    JOIN frequent c ON c.members = [item FOR item IN s.members IF NOT list_contains(a.members, item)]
    WHERE 10 * s.n >= 3 * a.n AND s.n * s.transactions >= a.n * c.n
)
