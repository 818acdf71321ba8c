-- Each pattern of agreement among all pairs of publications, with its count and score.
WITH RECURSIVE records AS (
    SELECT unique_id, nullif(title, '') AS title, nullif(pub_year, '') AS pub_year, nullif(venue, '') AS venue
    FROM publications
), comparisons (k, levels) AS (
    VALUES (1, 2), (2, 2), (3, 2)
), pairs AS (
    SELECT [
        coalesce((l.title = r.title)::INTEGER, -1),
        coalesce((l.pub_year = r.pub_year)::INTEGER, -1),
        coalesce((l.venue = r.venue)::INTEGER, -1)
    ] AS gammas
    FROM records l JOIN records r ON l.unique_id < r.unique_id
),
-- include fellegi_sunter_weights
SELECT gammas[1] AS gamma_title, gammas[2] AS gamma_pub_year, gammas[3] AS gamma_venue, n AS pair_count,
       weight AS match_weight, 1 / (1 + 2 ** (-weight)) AS match_probability
FROM weights
