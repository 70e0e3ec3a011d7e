-- The uploaded files that end up in the store: one sales file per name, and one stock file.
SELECT f.* EXCLUDE (csv_text)
FROM upload_files f
JOIN upload_verdicts USING (upload_id)
WHERE status <> 'rejected'
QUALIFY row_number() OVER (
    PARTITION BY f.shop_id, file_role, if(file_role = 'sales', file_name, '')
    ORDER BY uploaded_at DESC, file_id DESC
) = 1
