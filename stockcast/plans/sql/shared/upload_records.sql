-- The uploaded records with their fields by name, as text.
SELECT file_id, record_no,
       len(cells) > len(names) AS has_surplus,
       cells[list_position(names, 'date')] AS date_text,
       cells[list_position(names, 'item_id')] AS item_id,
       cells[list_position(names, 'item_name')] AS item_name,
       cells[list_position(names, 'quantity')] AS quantity_text,
       cells[list_position(names, 'current_stock')] AS stock_text,
       cells[list_position(names, 'snapshot_date')] AS snapshot_text
FROM (
    SELECT r.file_id, r.line_no::INTEGER AS record_no, h.fields AS names,
           [
               CASE WHEN lower(field) NOT IN ('', 'na', 'n/a', 'nan', 'null') THEN field END
               FOR field IN r.fields
           ] AS cells
    FROM upload_lines r
    JOIN upload_lines h ON h.file_id = r.file_id AND h.line_no = 0 AND r.line_no > 0
)
