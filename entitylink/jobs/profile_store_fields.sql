-- Counts, commonest value and greatest length of each column of both store sources.
WITH stacked AS (
    SELECT 'stores' AS table_name, * FROM stores
    UNION ALL
    SELECT 'registry_stores', * FROM registry_stores
), cells AS (
    SELECT table_name,
           unnest(['unique_id', 'store_name', 'address', 'zip_code', 'phone']) AS column_name,
           unnest([unique_id::VARCHAR, store_name, address, zip_code, phone]) AS cell
    FROM stacked
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS n, count(cell) AS present FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
       sum(n)::BIGINT AS row_count,
       sum(present)::BIGINT AS non_null_count,
       count(cell) AS distinct_count,
       first(cell ORDER BY present DESC, cell) AS top_value,
       max(present) AS top_count,
       max(length(cell))::INTEGER AS max_length
FROM counted
GROUP BY ALL
