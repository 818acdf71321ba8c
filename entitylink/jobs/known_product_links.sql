-- Offers and products that carry the same verified code.
SELECT DISTINCT offer_no, product_no, unique_id
FROM offers JOIN catalog_products USING (unique_id)
WHERE unique_id <> ''
