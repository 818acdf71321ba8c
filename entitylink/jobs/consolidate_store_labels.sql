-- Votes and status of each judged pair of listings.
WITH votes AS (
    SELECT task,
           if(task = 'dedupe', least(unique_id_l, unique_id_r), unique_id_l) AS id_l,
           if(task = 'dedupe', greatest(unique_id_l, unique_id_r), unique_id_r) AS id_r,
           count(*) FILTER (verdict = 'match') AS match_votes,
           count(*) FILTER (verdict = 'distinct') AS distinct_votes
    FROM store_labels
    WHERE verdict IN ('match', 'distinct') AND (task = 'link' OR (task = 'dedupe' AND unique_id_l <> unique_id_r))
    GROUP BY ALL
), known AS (
    SELECT 'dedupe' AS task, unique_id FROM stores
    UNION
    SELECT 'link', unique_id FROM registry_stores
)
SELECT votes.task, id_l AS unique_id_l, id_r AS unique_id_r, match_votes, distinct_votes,
       CASE
           WHEN l.unique_id IS NULL OR r.unique_id IS NULL THEN 'unknown_id'
           WHEN match_votes > 0 AND distinct_votes > 0 THEN 'conflict'
           WHEN match_votes > 0 THEN 'match'
           ELSE 'distinct'
       END AS status
FROM votes
LEFT JOIN known l ON l.task = 'dedupe' AND l.unique_id = id_l
LEFT JOIN known r ON r.task = votes.task AND r.unique_id = id_r
