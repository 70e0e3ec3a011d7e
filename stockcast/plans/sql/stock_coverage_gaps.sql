SELECT shop_id, item_id, issue, n_till_rows, n_counts
FROM (
    SELECT shop_id, item_id, count(*) - count(current_stock) AS n_till_rows,
           count(current_stock) AS n_counts, count(DISTINCT current_stock) AS n_numbers,
           unnest(['no_stock', 'no_sales', 'conflicting_counts']) AS issue
    FROM (
        SELECT shop_id, item_id, NULL AS current_stock FROM till_rows
        UNION ALL
        SELECT shop_id, item_id, current_stock
        FROM stock_counts
        WHERE run_date = DATE '2026-03-28' AND current_stock IS NOT NULL
    )
    WHERE item_id IS NOT NULL
    GROUP BY shop_id, item_id
)
WHERE CASE issue WHEN 'no_stock' THEN n_counts = 0
                 WHEN 'no_sales' THEN n_till_rows = 0
                 ELSE n_numbers > 1 END
