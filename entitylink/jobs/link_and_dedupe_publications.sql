-- Scored pairs within and across both bibliographies.
WITH RECURSIVE records AS (
    SELECT tag, unique_id, nullif(title, '') AS title, nullif(pub_year, '') AS pub_year, nullif(venue, '') AS venue
    FROM (SELECT 'df_1' AS tag, * FROM publications UNION SELECT 'df_2', * FROM citations)
), rarity AS (
    SELECT title AS same_title, log2(sum(count(*) ** 2) OVER () / sum(count(*)) OVER () / count(*)) AS adjustment
    FROM records
    WHERE title IS NOT NULL
    GROUP BY title
), comparisons (k, levels) AS (
    VALUES (1, 2), (2, 2)
), pairs AS (
    SELECT l.tag AS source_dataset_l, l.unique_id AS unique_id_l, r.tag AS source_dataset_r, r.unique_id AS unique_id_r,
           if(l.pub_year = r.pub_year, 0, 1) AS match_key,
           if(l.title = r.title, l.title, NULL) AS same_title,
           [coalesce((l.title = r.title)::INTEGER, -1), 1] AS gammas
    FROM records l JOIN records r USING (venue)
    WHERE (l.tag, l.unique_id) < (r.tag, r.unique_id) AND (l.pub_year = r.pub_year OR l.title = r.title)
),
-- include fellegi_sunter_weights
SELECT source_dataset_l, unique_id_l, source_dataset_r, unique_id_r, match_key,
       gammas[1] AS gamma_title, gammas[2] AS gamma_venue,
       weight + coalesce(adjustment, 0) AS match_weight, 1 / (1 + 2 ** (-match_weight)) AS match_probability
FROM pairs JOIN weights USING (gammas) LEFT JOIN rarity USING (same_title)
