-- Pairs of listings with the same name that are more likely than not to be duplicates.
WITH RECURSIVE sources AS (
    SELECT *, true AS is_left, true AS is_right FROM stores
),
-- include same_name_store_pairs
SELECT * FROM scored WHERE round(match_probability, 6) > 0.5
