-- The uploaded records read as stock rows.
SELECT record_no, file_id, item_id, item_name,
       CASE WHEN regexp_full_match(stock_text, '[+-]?\d+')
            THEN try_cast(stock_text AS INTEGER) END AS current_stock,
       CASE WHEN regexp_full_match(snapshot_text, '\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?')
            THEN try_cast(snapshot_text AS DATE) END AS snapshot_date
FROM upload_records
