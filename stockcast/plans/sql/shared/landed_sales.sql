-- The sales rows after the uploads have landed.
SELECT t.shop_id, source_file, sale_date, item_id, item_name, quantity
FROM till_rows t
ANTI JOIN landed_uploads u
    ON u.shop_id = t.shop_id AND u.file_name = t.source_file AND u.file_role = 'sales'
UNION ALL
SELECT shop_id, file_name, sale_date, item_id, item_name, quantity
FROM landed_uploads
JOIN readable_sales USING (file_id)
WHERE file_role = 'sales'
