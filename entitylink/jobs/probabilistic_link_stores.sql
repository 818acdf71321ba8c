-- Listings and registry records with the same name that are more likely than not to be the same store.
WITH RECURSIVE sources AS (
    SELECT *, true AS is_left, false AS is_right FROM stores
    UNION ALL
    SELECT *, false, true FROM registry_stores
),
-- include same_name_store_pairs
SELECT * FROM scored WHERE round(match_probability, 6) > 0.5
