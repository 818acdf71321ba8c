-- Invoice lines per partition and country.
SELECT CASE country WHEN 'CN' THEN 0 WHEN 'AU' THEN 1 WHEN 'US' THEN 2 ELSE 3 END AS partition_no,
       country,
       count(*) AS row_count
FROM inventory_lines
GROUP BY ALL
