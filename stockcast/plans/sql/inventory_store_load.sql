SELECT 'daily_sales' AS table_name, shop_id, count(*) AS n_rows,
       count(DISTINCT item_id) AS n_items, sum(daily_demand)::BIGINT AS total_units
FROM daily_rows
GROUP BY ALL
UNION ALL
SELECT 'stock_snapshot', shop_id, count(*), count(DISTINCT item_id),
       coalesce(sum(current_stock), 0)::BIGINT
FROM stock_counts
WHERE run_date = DATE '2026-03-28'
GROUP BY ALL
