-- Common table expressions that grade and weigh all pairs of listings with the same name.
-- They need sources: store rows with the flags is_left and is_right. Without a second source both are true.
records AS (
    SELECT is_left, is_right, unique_id, store_name, nullif(address, '') AS address, nullif(zip_code, '') AS zip_code
    FROM sources
    WHERE unique_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY is_left, unique_id) AND store_name <> ''
), rarity AS (
    SELECT store_name, log2(sum(count(*) ** 2) OVER () / sum(count(*)) OVER () / count(*)) AS adjustment
    FROM records
    GROUP BY store_name
), comparisons (k, column_name, levels) AS (
    VALUES (1, 'store_name', 4), (2, 'address', 2), (3, 'zip_code', 2)
), pairs AS (
    SELECT l.unique_id AS unique_id_l, r.unique_id AS unique_id_r, store_name,
           [3, coalesce((l.address = r.address)::INTEGER, -1), coalesce((l.zip_code = r.zip_code)::INTEGER, -1)] gammas
    FROM records l JOIN records r USING (store_name)
    WHERE l.is_left AND r.is_right AND (NOT l.is_right OR l.unique_id < r.unique_id)
),
-- include fellegi_sunter_weights
, scored AS (
    SELECT unique_id_l, unique_id_r,
           gammas[1] AS gamma_store_name, gammas[2] AS gamma_address, gammas[3] AS gamma_zip_code,
           weight + adjustment AS match_weight, 1 / (1 + 2 ** (-match_weight)) AS match_probability
    FROM pairs JOIN weights USING (gammas) JOIN rarity USING (store_name)
)
