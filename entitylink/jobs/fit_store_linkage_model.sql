-- The parameters of the model fitted on all pairs of listings with the same name.
WITH RECURSIVE sources AS (
    SELECT *, true AS is_left, true AS is_right FROM stores
),
-- include same_name_store_pairs
SELECT column_name, gamma::INTEGER AS gamma, m, u, log2(m / u) AS log2_bayes_factor,
       (SELECT m FROM model WHERE k = 0) AS match_share
FROM model JOIN comparisons USING (k)
