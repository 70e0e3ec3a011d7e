-- The uploaded records that can be read as sales rows.
SELECT file_id, item_id, item_name,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?')
            THEN try_cast(date_text AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+')
            THEN try_cast(quantity_text AS INTEGER) END AS quantity
FROM upload_records
WHERE NOT has_surplus
  AND (date_text IS NULL OR sale_date IS NOT NULL)
  AND (quantity_text IS NULL OR quantity IS NOT NULL)
