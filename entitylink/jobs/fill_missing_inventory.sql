-- Invoice lines with empty text for null, and the number of such replacements.
SELECT coalesce(invoice_no, '') AS invoice_no, coalesce(stock_code, '') AS stock_code,
       coalesce(description, '') AS description, coalesce(quantity, '') AS quantity,
       coalesce(invoice_date, '') AS invoice_date, coalesce(unit_price, '') AS unit_price,
       coalesce(customer_id, '') AS customer_id, coalesce(country, '') AS country,
       (8 - list_count([
           invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
       ]))::INTEGER AS filled_fields
FROM inventory_lines
