SELECT stock_row_id, shop_id, item_id, item_name, current_stock,
       (round(10 * total / n_days) / 10)::DECIMAL(18, 1) AS avg_daily_demand_14d,
       (round(10 * n_days * current_stock / nullif(total, 0)) / 10)::DECIMAL(18, 1)
           AS est_days_supply
FROM stock_counts
JOIN (
    SELECT shop_id, item_id, sum(daily_demand) AS total, count(*) AS n_days
    FROM daily_rows
    WHERE sale_date >= DATE '2026-03-14'
    GROUP BY ALL
) USING (shop_id, item_id)
WHERE run_date = DATE '2026-03-28'
