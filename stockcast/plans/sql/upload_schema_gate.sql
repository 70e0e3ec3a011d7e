SELECT file_id, upload_id, if(missing = [], 'accepted', 'rejected') AS status,
       coalesce(array_to_string(missing, ', '), '') AS missing_columns,
       if(missing = [], len(string_split(regexp_replace(csv_text, '\n$', ''), chr(10))) - 1, 0)
           AS n_rows,
       file_role = 'sales' AND NOT file_name GLOB 'sales_*.csv' AS name_warning
FROM (
    SELECT f.*,
           [
               name FOR name IN if(
                   file_role = 'sales',
                   ['date', 'item_id', 'item_name', 'quantity', 'transaction_id'],
                   ['current_stock', 'item_id', 'item_name']
               )
               IF NOT list_contains(coalesce(h.fields, []), name)
           ] AS missing
    FROM upload_files f
    LEFT JOIN upload_lines h ON h.file_id = f.file_id AND h.line_no = 0
)
