-- Frequency and weight adjustment of each store name.
WITH latest AS (
    SELECT * FROM stores WHERE unique_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY unique_id)
), shares AS (
    SELECT store_name, count(*) AS record_count, count(*) / sum(count(*)) OVER () AS frequency
    FROM latest
    WHERE store_name <> ''
    GROUP BY store_name
)
SELECT *, log2(sum(frequency * frequency) OVER () / frequency) AS weight_adjustment FROM shares
