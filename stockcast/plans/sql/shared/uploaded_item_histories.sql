-- The items that a run on the uploads ranks, with their stock and the history that it trains on.
SELECT shop_id, item_id, upload_id, current_stock,
       count(DISTINCT sale_date) AS n_days, coalesce(sum(quantity), 0)::BIGINT AS history_demand
FROM landed_sales
JOIN (
    SELECT shop_id, item_id, upload_id, last(current_stock ORDER BY record_no) AS current_stock
    FROM landed_uploads
    JOIN typed_stock USING (file_id)
    WHERE file_role = 'stock' AND current_stock IS NOT NULL
    GROUP BY shop_id, item_id, upload_id
) USING (shop_id, item_id)
WHERE regexp_full_match(source_file, 'sales_.*_\d{4}\.csv') AND item_name IS NOT NULL
  AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2026-03-27'
GROUP BY ALL
HAVING n_days >= 2
