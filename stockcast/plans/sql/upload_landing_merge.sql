SELECT shop_id, source_file, file_id, coalesce(n_rows, 0) AS n_rows,
       coalesce(total_quantity, 0)::BIGINT AS total_quantity,
       regexp_full_match(source_file, 'sales_.*_\d{4}\.csv') AS is_ingested
FROM (
    SELECT shop_id, source_file, count(*) AS n_rows, sum(quantity) AS total_quantity
    FROM landed_sales
    GROUP BY ALL
)
FULL JOIN (
    SELECT shop_id, file_name AS source_file, file_id FROM landed_uploads WHERE file_role = 'sales'
) USING (shop_id, source_file)
