SELECT f.shop_id, r.*
FROM (
    SELECT shop_id, last(file_id ORDER BY uploaded_at, file_id) AS file_id
    FROM upload_files
    JOIN upload_schema_gate USING (file_id)
    WHERE file_role = 'stock' AND status = 'accepted'
    GROUP BY shop_id
) f
JOIN typed_stock r USING (file_id)
