SELECT shop_id, sale_date, item_id, item_name,
       coalesce(sum(quantity), 0)::BIGINT AS daily_demand,
       count(DISTINCT file_id) AS n_files
FROM (
    SELECT file_id, shop_id
    FROM upload_files
    WHERE file_role = 'sales' AND regexp_full_match(file_name, 'sales_.*_\d{4}\.csv')
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, file_name ORDER BY uploaded_at DESC, file_id DESC
    ) = 1
)
JOIN upload_schema_gate USING (file_id)
JOIN readable_sales USING (file_id)
WHERE status = 'accepted'
  AND sale_date IS NOT NULL AND item_id IS NOT NULL AND item_name IS NOT NULL
GROUP BY ALL
