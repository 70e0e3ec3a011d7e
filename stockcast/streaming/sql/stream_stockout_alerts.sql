SELECT shop_id, item_id, current_stock, min(sale_date) AS stockout_date,
       first(sold ORDER BY sale_date)::BIGINT AS units_sold
FROM (
    SELECT *, sum(daily_demand) OVER (PARTITION BY shop_id, item_id ORDER BY sale_date) AS sold
    FROM item_days
    WHERE sale_date BETWEEN DATE '2026-02-28' AND DATE '2026-03-27'
)
JOIN last_counts USING (shop_id, item_id)
WHERE run_date = DATE '2026-02-28' AND sold >= current_stock
GROUP BY ALL
