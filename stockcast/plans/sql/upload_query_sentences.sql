SELECT file_id,
       'CSV file with columns: ' || array_to_string(fields, ', ') AS column_sentence,
       'items sold in this dataset: '
           || coalesce(array_to_string(items[1:5], ', '), 'unknown products') AS item_sentence
FROM upload_files
JOIN upload_lines USING (file_id)
LEFT JOIN (
    SELECT file_id, list(item_name ORDER BY first_seen) AS items
    FROM (
        SELECT file_id, item_name, min(record_no) AS first_seen
        FROM upload_records
        WHERE record_no <= 50 AND item_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (file_id)
WHERE file_role = 'sales' AND line_no = 0
