-- The distinct judged pairs of store records, as the exported files must hold them.
SELECT DISTINCT task, verdict,
       record_l.store_name AS store_name_l, record_l.address AS address_l,
       record_l.zip_code AS zip_code_l, record_l.phone AS phone_l,
       record_r.store_name AS store_name_r, record_r.address AS address_r,
       record_r.zip_code AS zip_code_r, record_r.phone AS phone_r
FROM store_labels
WHERE verdict IN ('match', 'distinct') AND record_l IS NOT NULL AND record_r IS NOT NULL
